-- uses: nightly_positions, measured_positions
SELECT *
FROM (SELECT vehicle_id, date, sum(driven_meters) AS stored_meters FROM nightly_positions GROUP BY ALL)
JOIN (SELECT vehicle_id, date, sum(driven_meters) AS restated_meters FROM measured_positions GROUP BY ALL)
    USING (vehicle_id, date)
WHERE abs(stored_meters - restated_meters) > 1
