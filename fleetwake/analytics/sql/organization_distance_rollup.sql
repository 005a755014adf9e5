-- uses: measured_positions
SELECT ['organization_date', 'organization', 'date', 'total'][grouping(organization_id, date) + 1] AS level,
    organization_id, date, count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles,
    sum(driven_meters) AS driven_meters
FROM measured_positions
GROUP BY CUBE (organization_id, date)
HAVING positions > 0
