-- Saved-query rows that are not first-page fetches. report_date is null where no report covers the row.
SELECT *, CASE WHEN time_of_exec::TIME <= TIME '23:59:59' THEN time_of_exec::DATE END AS report_date
FROM query_audit
WHERE query_id IS NOT NULL AND query_sql NOT ILIKE '%limit 0, 101%'
