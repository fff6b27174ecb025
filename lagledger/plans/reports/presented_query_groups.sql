SELECT strftime(report_date, '%d %b %Y 00:00:00') AS "Date",
    concat(
        '<a href="https://app.example/ui/#/queries/addedit?queryId=', query_id, '" target="_blank">',
        summary.title.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;'),
        '</a>'
    ) AS "Title",
    name AS "Name", runs AS "Number of Queries", time_taken AS "Time Taken (in seconds)"
FROM ${daily_query_user_summary} summary
