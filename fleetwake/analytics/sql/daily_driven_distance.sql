-- uses: measured_positions
SELECT vehicle_id, date, count(*) AS positions, sum(driven_meters) AS driven_meters
FROM measured_positions
GROUP BY vehicle_id, date
