SELECT call_id AS "Call Id", call_start_time AS "Call Start Time", call_end_time AS "Call End Time",
    time_taken AS "Time Taken (in seconds)"
FROM ${call_seconds}
