-- uses: duty_events
SELECT vehicle_id, started_at, ended_at, date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
    organization_id
FROM (
    SELECT vehicle_id, event_at AS started_at,
        (SELECT min(deregisted_at) FROM deregister_events d
            WHERE d.vehicle_id = e.vehicle_id AND deregisted_at >= event_at) AS ended_at,
        (SELECT min(organization_id) FROM register_events r
            WHERE r.vehicle_id = e.vehicle_id AND registed_at = event_at) AS organization_id
    FROM duty_events e
    WHERE is_register AND after_register IS NOT TRUE
)
