WITH labelled AS (
    SELECT DISTINCT audit_id, query_id,
        (CASE WHEN query_id IS NULL THEN query_sql ELSE title END)
            .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;') AS label
    FROM query_audit
    LEFT JOIN saved_queries USING (query_id)
)
SELECT audit_id, query_id, CASE WHEN query_id IS NULL THEN label ELSE concat(
    '<a href="https://app.example/ui/#/queries/addedit?queryId=', query_id, '" target="_blank">', label, '</a>'
) END AS title
FROM labelled
