SELECT report_date, database AS db,
    '<table><thead><tr><th>Start Time</th><th>Query</th><th>Time Taken (in seconds)</th></tr></thead><tbody>'
    || string_agg(concat(
        '<tr><td>', strftime(start_time, '%d %b %Y %H:%M:%S'), '</td><td>',
        query.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;'),
        '</td><td>', time_taken, '</td></tr>'
    ), '' ORDER BY rank)
    || '</tbody></table>' AS html
FROM ${slowest_statements_per_database}
GROUP BY report_date, database
