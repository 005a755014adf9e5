-- uses: measured_positions
SELECT organization_id, date,
    row_number() OVER (PARTITION BY organization_id, date ORDER BY round(meters) DESC, vehicle_id)::INT AS place,
    vehicle_id, meters AS driven_meters
FROM (SELECT organization_id, date, vehicle_id, sum(driven_meters) AS meters FROM measured_positions GROUP BY ALL)
WHERE organization_id IS NOT NULL
QUALIFY place <= 5
