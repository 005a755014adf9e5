-- Every member of every delivered JSON object, at any depth.
-- uses: source_lines
WITH RECURSIVE members AS (
    SELECT object_key, line_no, []::VARCHAR[] AS keys, document AS content FROM source_lines WHERE document IS NOT NULL
    UNION ALL
    SELECT object_key, line_no, list_append(keys, unnest(json_keys(content))), unnest(json_extract(content, '$.*'))
    FROM members
    WHERE json_type(content) = 'OBJECT'
)
SELECT object_key, line_no, keys,
    CASE
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(coalesce(json_type(content), 'null'))
    END AS json_type
FROM members
WHERE len(keys) > 0
