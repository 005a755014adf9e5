WITH reports AS (FROM update_events WHERE vehicle_id IS NOT NULL AND organization_id IS NOT NULL)
SELECT organization_id, today AS date, count(*) FILTER (r.date = today) AS updates,
    count(DISTINCT vehicle_id) FILTER (r.date = today) AS day_vehicles, count(DISTINCT vehicle_id) AS week_vehicles
FROM (SELECT DISTINCT organization_id, date AS today FROM reports) JOIN reports r USING (organization_id)
WHERE r.date BETWEEN today - 6 AND today
GROUP BY organization_id, today
