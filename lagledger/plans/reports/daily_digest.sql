SELECT report_date, section_no, title, html FROM ${daily_digest_sections} WHERE report_date = DATE '2024-01-15'
