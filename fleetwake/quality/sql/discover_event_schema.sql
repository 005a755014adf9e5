-- uses: line_members
SELECT if(json_type(document, '$.event') = 'VARCHAR', event, '(none)') AS event, array_to_string(keys, '.') AS path,
    json_type, count(DISTINCT (object_key, line_no)) AS line_count, min(object_key[6:15]) AS first_day
FROM line_members JOIN source_lines USING (object_key, line_no)
GROUP BY ALL
