-- The rows that each run of "visible" writes to each table.
-- uses: operations_of_runs, positions_of_runs
SELECT run, table_name, count(*) AS row_count
FROM (
    SELECT run, table_name FROM visible WHERE date = run_date
    UNION ALL SELECT run, 'vehicle_position_data' FROM positions_of_runs
    UNION ALL SELECT run, 'vehicle_operation_metadata' FROM operations_of_runs
)
GROUP BY ALL
