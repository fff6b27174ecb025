WITH points AS (
    SELECT db, rows_examined / 1000000 AS x, (query_time - lock_time) / 1000000 AS y
    FROM ${application_statements}
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT db, count(*) AS statements,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS seconds_per_million_rows,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS base_seconds,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points
GROUP BY db
