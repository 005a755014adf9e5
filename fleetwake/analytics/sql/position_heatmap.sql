-- uses: vehicle_fixes
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::INT AS cell_row, floor(long * cells_per_degree)::INT AS cell_col,
    count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT updated_at::DATE) AS active_days
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM vehicle_fixes)
GROUP BY ALL
