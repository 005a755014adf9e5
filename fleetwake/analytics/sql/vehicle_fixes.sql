-- One valid report per vehicle and instant.
-- uses: valid_reports
SELECT vehicle_id, updated_at, lat, long
FROM valid_reports
QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id, updated_at ORDER BY lat, long)
