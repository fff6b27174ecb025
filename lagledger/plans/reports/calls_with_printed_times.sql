SELECT * REPLACE (
    strftime("Call Start Time", '%d %b %Y %H:%M:%S') AS "Call Start Time",
    strftime("Call End Time", '%d %b %Y %H:%M:%S') AS "Call End Time"
)
FROM ${calls_under_headers}
