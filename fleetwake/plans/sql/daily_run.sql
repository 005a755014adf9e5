-- uses: run_on_history as visible, operations_of_runs, positions_of_runs
SELECT vehicle_id, coalesce(positions, 0) AS positions, coalesce(meters, 0) AS driven_meters,
    coalesce(operations, 0) AS operations
FROM (SELECT vehicle_id, count(*) AS positions, sum(driven_meters) AS meters FROM positions_of_runs GROUP BY ALL)
FULL JOIN (SELECT vehicle_id, count(*) AS operations FROM operations_of_runs GROUP BY ALL) USING (vehicle_id)
