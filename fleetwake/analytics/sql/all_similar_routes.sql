-- Every pair of similar routes, of which the MinHash search may miss a few.
-- uses: valid_reports
WITH routes AS (
    SELECT *, count(*) OVER (PARTITION BY event_day, vehicle_id) AS cells
    FROM (
        SELECT DISTINCT updated_at::DATE AS event_day, vehicle_id, floor(lat * 200) AS y, floor(long * 200) AS x
        FROM valid_reports
    )
    QUALIFY cells >= 10
)
SELECT event_day, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, count(*) AS shared_cells,
    count(*) / (a.cells + b.cells - count(*)) AS similarity
FROM routes a JOIN routes b USING (event_day, y, x)
WHERE a.vehicle_id < b.vehicle_id
GROUP BY event_day, a.vehicle_id, b.vehicle_id, a.cells, b.cells
HAVING 5 * count(*) >= 3 * (a.cells + b.cells - count(*))
