-- uses: active_operating_periods
SELECT organization_id, date, count(*) AS updates, count(*) FILTER (NOT covered) AS outside_updates,
    count(DISTINCT vehicle_id) FILTER (NOT covered) AS outside_vehicles
FROM (
    SELECT *, EXISTS (FROM active_operating_periods p WHERE p.organization_id = u.organization_id
        AND date_trunc('second', updated_at) BETWEEN start AND finish) AS covered
    FROM update_events u
    WHERE organization_id IS NOT NULL AND updated_at IS NOT NULL
)
GROUP BY organization_id, date
