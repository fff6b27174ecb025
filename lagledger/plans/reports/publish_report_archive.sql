SELECT report_date, section_no,
    report_date || '/' || [
        'slowest_running_queries.html', 'most_run_saved_queries.html', 'users_running_most_queries.html',
        'slow_api_calls.html', 'slow_logs.html'
    ][section_no] AS path,
    report_rows, regexp_extract(html, '(?s)<table>.*</table>') AS html
FROM ${daily_digest_sections}
