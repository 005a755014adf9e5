-- uses: measured_positions
SELECT date, vehicle_id, date_trunc('second', updated_at) AS updated_at, lat, long, driven_meters
FROM measured_positions
