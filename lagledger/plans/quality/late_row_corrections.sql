WITH counts AS (
    SELECT report_date, user_id,
        count(*) FILTER (logged_at IS NULL OR logged_at < report_date + INTERVAL 25 HOUR) AS sent_count,
        count(*) AS final_count
    FROM ${counted_audit_rows}
    JOIN users ON user_id = run_by
    WHERE report_date IS NOT NULL
    GROUP BY report_date, user_id
), placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY report_date ORDER BY sent_count DESC, user_id) AS sent_place,
        row_number() OVER (PARTITION BY report_date ORDER BY final_count DESC, user_id) AS final_place
    FROM counts
)
SELECT report_date, user_id,
    CASE WHEN sent_place <= 10 AND sent_count > 0 THEN sent_place::INT END AS sent_rank,
    CASE WHEN final_place <= 10 THEN final_place::INT END AS final_rank,
    sent_count, final_count
FROM placed
WHERE coalesce(sent_rank, final_rank) IS NOT NULL
    AND (sent_rank IS DISTINCT FROM final_rank OR sent_count <> final_count)
