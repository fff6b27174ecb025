WITH RECURSIVE statements AS (
    SELECT db, start_time, start_time + to_microseconds(max(query_time)) AS end_time,
        max(lock_time) >= 100000 AS waits
    FROM slow_log
    WHERE db IS NOT NULL AND start_time IS NOT NULL AND query_time IS NOT NULL
    GROUP BY db, start_time
), waiting AS (
    SELECT waiter.db, waiter.start_time, max(blocker.start_time) AS blocker_start
    FROM statements waiter
    LEFT JOIN statements blocker ON blocker.db = waiter.db
        AND blocker.start_time < waiter.start_time AND waiter.start_time < blocker.end_time
    WHERE waiter.waits
    GROUP BY ALL
), chains AS (
    SELECT *, start_time AS reached, 0::BIGINT AS steps FROM waiting
    UNION ALL
    SELECT chains.db, chains.start_time, chains.blocker_start, waiting.blocker_start, steps + 1
    FROM chains
    JOIN waiting ON waiting.db = chains.db AND waiting.start_time = reached
    WHERE waiting.blocker_start IS NOT NULL
)
SELECT db, start_time, blocker_start, min(reached) AS root_start, max(steps) AS depth
FROM chains
GROUP BY ALL
