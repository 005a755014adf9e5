-- uses: duty_events
SELECT u.vehicle_id, date, coalesce(state, 'unknown') AS status, count(*) AS updates,
    min(updated_at) AS first_at, max(updated_at) AS last_at
FROM (FROM update_events WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL) u
ASOF LEFT JOIN (
    SELECT vehicle_id, event_at, if(bool_and(is_register), 'registered', 'deregistered') AS state
    FROM duty_events
    GROUP BY vehicle_id, event_at
) e ON u.vehicle_id = e.vehicle_id AND updated_at >= event_at
GROUP BY ALL
