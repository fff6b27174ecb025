SELECT query_id, count(*) AS log_rows, (count(*) + 1) // 2 AS runs FROM ${counted_audit_rows} GROUP BY ALL
