WITH RECURSIVE used AS (
    SELECT *, time_of_exec + to_milliseconds(time_to_finish) + to_seconds(lifetime_seconds) AS expiry,
        row_number() OVER (PARTITION BY text, lifetime_seconds ORDER BY time_of_exec, audit_id) AS place
    FROM (
        SELECT DISTINCT audit_id, query_id, time_of_exec, time_to_finish, sha256(query_sql) AS text
        FROM query_audit
        WHERE time_of_exec IS NOT NULL AND query_sql <> '' AND time_to_finish >= 0
    ), (VALUES (60), (600), (3600), (86400)) AS lifetimes (lifetime_seconds)
), linked AS MATERIALIZED (
    SELECT used.*, later.place AS next_place
    FROM used
    ASOF LEFT JOIN (SELECT text, lifetime_seconds, time_of_exec, min(place) AS place FROM used GROUP BY ALL) AS later
        ON used.text = later.text AND used.lifetime_seconds = later.lifetime_seconds AND used.expiry <= later.time_of_exec
), misses AS (
    SELECT text, lifetime_seconds, place, next_place FROM linked WHERE place = 1
    UNION ALL
    SELECT linked.text, linked.lifetime_seconds, linked.place, linked.next_place
    FROM misses
    JOIN linked ON linked.text = misses.text AND linked.lifetime_seconds = misses.lifetime_seconds
        AND linked.place = misses.next_place
)
SELECT lifetime_seconds, query_id, count(*) AS statements, count(*) FILTER (misses.place IS NULL) AS hits,
    sum(time_to_finish)::BIGINT AS total_ms,
    coalesce(sum(time_to_finish) FILTER (misses.place IS NULL), 0)::BIGINT AS saved_ms
FROM linked
LEFT JOIN misses USING (text, lifetime_seconds, place)
GROUP BY ALL
