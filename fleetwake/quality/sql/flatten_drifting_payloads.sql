-- uses: line_members
WITH used AS (
    FROM source_lines WHERE reason IS NULL AND event = 'update' AND date BETWEEN DATE '2019-06-01' AND DATE '2019-06-04'
), filled AS (
    SELECT date, array_to_string(keys[2:], '.') AS column_name, count(DISTINCT (object_key, line_no)) AS filled_rows
    FROM line_members JOIN used USING (object_key, line_no)
    WHERE keys[1] = 'data' AND json_type NOT IN ('object', 'null')
    GROUP BY ALL
)
SELECT date, column_name, row_count, coalesce(filled_rows, 0) AS filled_rows
FROM (SELECT date, count(*) AS row_count FROM used GROUP BY date)
JOIN (SELECT DISTINCT column_name FROM filled) ON true
LEFT JOIN filled USING (date, column_name)
