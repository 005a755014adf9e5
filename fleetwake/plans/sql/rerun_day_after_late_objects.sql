-- uses: repeated_runs as visible, table_sizes_of_runs, table_names
SELECT table_name,
    coalesce(max(row_count) FILTER (run = 'first'), 0) AS rows_first,
    coalesce(max(row_count) FILTER (run = 'final'), 0) AS rows_final
FROM table_names LEFT JOIN table_sizes_of_runs USING (table_name)
GROUP BY table_name
