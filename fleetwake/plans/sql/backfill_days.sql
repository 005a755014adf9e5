-- uses: backfill_runs as visible, table_sizes_of_runs, table_names
SELECT date, table_name, coalesce(row_count, 0) AS row_count
FROM (
    SELECT DISTINCT object_key[6:15]::DATE AS date FROM event_lines WHERE object_key SIMILAR TO 'data/2019-06-0[1-4].*'
)
JOIN table_names ON true
LEFT JOIN (SELECT * RENAME (run AS date) FROM table_sizes_of_runs) USING (date, table_name)
