-- The five sections of every day from 2024-01-01 through 2024-02-05.
WITH sections (section_no, title, headers) AS (
    VALUES
        (1, 'Top 5 slowest running queries.', ['Title', 'Name', 'Time Taken (in seconds)']),
        (2, 'Top 5 most run saved queries.', ['Title', 'Name', 'Count']),
        (3, 'Top 10 users running most queries.', ['Name', 'Count']),
        (4, 'Top 5 Slow API Calls.',
            ['Name', 'Method', 'Call Start Time', 'Call End Time', 'Url', 'Time Taken (in seconds)']),
        (5, 'Top 5 Slow Queries from slow query log.',
            ['Start Time', 'Query', 'Time Taken (in seconds)', 'Database'])
), shown (section_no, report_date, rank, query_id, texts) AS (
    SELECT 1, report_date, rank, query_id, [title, name, time_taken::TEXT]
    FROM ${daily_slowest_saved_queries}
    UNION ALL
    SELECT 2, report_date, rank, query_id, [title, name, count::TEXT] FROM ${daily_most_run_saved_queries}
    UNION ALL
    SELECT 3, report_date, rank, NULL, [name, count::TEXT] FROM ${daily_most_active_users}
    UNION ALL
    SELECT 4, report_date, rank, NULL, [name, method, strftime(call_start_time, '%d %b %Y %H:%M:%S'),
        strftime(call_end_time, '%d %b %Y %H:%M:%S'), url, time_taken::TEXT]
    FROM ${daily_slowest_api_calls}
    UNION ALL
    SELECT 5, report_date, rank, NULL,
        [strftime(start_time, '%d %b %Y %H:%M:%S'), query, time_taken::TEXT, database]
    FROM ${daily_slowest_statements}
), escaped AS (
    SELECT *, [
        concat(value).replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
        FOR value IN texts
    ] AS cells
    FROM shown
), lines AS (
    SELECT section_no, report_date, rank, concat(
        '<tr><td>',
        coalesce('<a href="https://app.example/ui/#/queries/addedit?queryId=' || query_id
            || '" target="_blank">' || cells[1] || '</a>', cells[1]),
        '</td><td>', array_to_string(cells[2:], '</td><td>'), '</td></tr>'
    ) AS line
    FROM escaped
), daily_sections AS (
    SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-02-05', INTERVAL 1 DAY))::DATE AS report_date
    FROM sections
)
SELECT report_date, section_no, title, count(rank) AS report_rows, concat(
    '<h3>', title, '</h3><table><thead><tr><th>', array_to_string(headers, '</th><th>'),
    '</th></tr></thead><tbody>', string_agg(line, '' ORDER BY rank), '</tbody></table><br>'
) AS html
FROM daily_sections
LEFT JOIN lines USING (report_date, section_no)
GROUP BY report_date, section_no, title, headers
