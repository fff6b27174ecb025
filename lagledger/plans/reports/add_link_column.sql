SELECT DISTINCT audit_id, query_id,
    '<a href="https://app.example/ui/#/queries/addedit?queryId=' || query_id
    || '" target="_blank">Click here</a>' AS "URL"
FROM query_audit
