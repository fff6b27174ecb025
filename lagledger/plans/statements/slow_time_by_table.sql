WITH tokenised AS (
    SELECT query_time, lowered
        .regexp_replace('''[^'']*''', '?', 'g')
        .replace('`', '')
        .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g')
        .regexp_extract_all('[a-z0-9_]+|.') AS tokens
    FROM ${application_statements}
), named AS (
    SELECT query_time, unnest(list_distinct([
        CASE WHEN tokens[i + 3] = '.' AND tokens[i + 4] SIMILAR TO '\w+' THEN tokens[i + 4] ELSE tokens[i + 2] END
        FOR i IN range(1, len(tokens))
        IF tokens[i] IN ('from', 'join', 'into', 'update') AND tokens[i + 1] = ' '
            AND tokens[i + 2] SIMILAR TO '\w+'
    ])) AS table_name
    FROM tokenised
)
SELECT table_name, count(*) AS statements, sum(query_time)::BIGINT AS total_us, max(query_time) AS longest_us
FROM named
GROUP BY table_name
