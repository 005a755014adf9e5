SELECT object_key, landed_at, len(content) AS line_count,
    first_value(object_key) OVER (PARTITION BY content ORDER BY landed_at, object_key) AS original_key
FROM (
    SELECT object_key, max(landed_at) AS landed_at, list({'no': line_no, 'text': line} ORDER BY line_no) AS content
    FROM event_lines
    WHERE starts_with(object_key, 'data/')
    GROUP BY object_key
)
QUALIFY object_key <> original_key
