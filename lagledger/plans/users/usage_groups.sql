WITH RECURSIVE links AS (
    SELECT user_id, query_id
    FROM query_audit
    JOIN users ON user_id = run_by
    JOIN saved_queries USING (query_id)
    GROUP BY user_id, query_id
    HAVING count(DISTINCT time_of_exec::DATE) >= 3
), kept AS (
    SELECT * FROM links
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 10 AND count(*) OVER (PARTITION BY query_id) <= 10
), reachable AS (
    SELECT user_id, user_id AS peer FROM kept
    UNION
    SELECT reachable.user_id, onward.user_id
    FROM reachable
    JOIN kept ON kept.user_id = peer
    JOIN kept onward USING (query_id)
), grouped AS (
    SELECT user_id, min(peer) AS group_id FROM reachable GROUP BY user_id
), members AS (
    SELECT 'user' AS kind, user_id AS id, group_id FROM grouped
    UNION
    SELECT 'query', query_id, group_id FROM grouped JOIN kept USING (user_id)
)
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY group_id) AS group_users,
    count(*) FILTER (kind = 'query') OVER (PARTITION BY group_id) AS group_queries
FROM members
