SELECT * EXCLUDE (path),
    CASE WHEN path IS NOT NULL THEN array_to_string(
        [CASE WHEN part SIMILAR TO '[0-9]+' THEN '{id}' ELSE part END FOR part IN string_split(path, '/')], '/'
    ) END AS route
FROM (
    SELECT *, rtrim(regexp_replace(regexp_extract(url, '^[^?#;]*'), '^[A-Za-z]+://[^/]*', ''), '/') AS path
    FROM api_calls
)
