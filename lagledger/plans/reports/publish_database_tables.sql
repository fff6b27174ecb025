WITH named AS (
    SELECT *, left(regexp_replace(lower(db), '[^a-z0-9_]+', '-', 'g'), 48) AS plain,
        CASE WHEN regexp_matches(plain, '^[a-z0-9]') THEN plain ELSE 'x' || plain END AS visible,
        CASE WHEN db IS NULL THEN 'none.null' WHEN db = visible THEN db ELSE visible || '.' || left(sha256(db), 32) END
            AS file_name
    FROM ${render_html_tables}
    WHERE report_date BETWEEN '2024-01-01' AND '2024-02-05'
)
SELECT report_date, db, report_date || '/' || file_name || '.html' AS path, html
FROM named
