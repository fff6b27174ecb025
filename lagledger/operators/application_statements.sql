-- Slow statements that are not backups. report_date is null where no report covers the row.
SELECT *,
    CASE WHEN start_time::TIME <= TIME '23:59:59' THEN start_time::DATE END AS report_date,
    translate(query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM ${decoded_slow_log}
WHERE query NOT LIKE '%SQL_NO_CACHE%'
