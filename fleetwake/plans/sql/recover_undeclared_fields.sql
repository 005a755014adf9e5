-- uses: source_lines
WITH RECURSIVE members AS (
    SELECT date, event, event_at, id, '' AS path, document AS content
    FROM source_lines
    WHERE reason IS NULL AND date IS NOT NULL
    UNION ALL
    SELECT date, event, event_at, id, path || '/' || replace(replace(unnest(keys), '~', '~0'), '/', '~1'), unnest(items)
    FROM (
        SELECT *, json_type(content) = 'OBJECT' AS is_object,
            if(is_object, json_keys(content), range(json_array_length(content)::BIGINT)::VARCHAR[]) AS keys,
            if(is_object, json_extract(content, '$.*'), json_extract(content, '$[*]')) AS items
        FROM members
        WHERE json_type(content) IN ('OBJECT', 'ARRAY')
    )
)
SELECT date, event, event_at, id, path,
    CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type,
    if(json_type <> 'number', content ->> '$', NULL) AS text_value,
    if(json_type = 'number', try_cast(content ->> '$' AS DOUBLE), NULL) AS number_value
FROM members
WHERE json_type(content) NOT IN ('OBJECT', 'ARRAY', 'NULL') AND path NOT IN ('/event', '/on', '/at', '/organization_id',
    '/data/id', '/data/start', '/data/finish', '/data/location/lat', '/data/location/lng', '/data/location/at')
