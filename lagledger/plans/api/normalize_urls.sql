WITH split AS (
    SELECT DISTINCT call_id, regexp_extract(
        url, '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)', ['scheme', 'authority', 'path']
    ) AS parts
    FROM api_calls
)
SELECT call_id, CASE
    WHEN contains(parts.authority, '[') <> contains(parts.authority, ']') THEN 'Unknown Server URL'
    ELSE regexp_replace(
        lower(parts.scheme) || '://' || parts.authority || regexp_replace(parts.path, ';[^/]*$', ''), '/$', ''
    )
END AS normalized_url
FROM split
