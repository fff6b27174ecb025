SELECT report_date, sum(report_rows)::BIGINT AS report_rows, string_agg(html, '' ORDER BY section_no) AS html
FROM ${daily_digest_sections}
GROUP BY report_date
