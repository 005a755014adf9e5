WITH reports AS (
    SELECT *,
        updated_at > lag(updated_at) OVER (PARTITION BY vehicle_id ORDER BY updated_at) + INTERVAL 1 HOUR AS resumes
    FROM update_events
    WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL
), shifts AS (
    SELECT vehicle_id, min(updated_at) AS began, max(updated_at) AS ended
    FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY vehicle_id ORDER BY updated_at) AS shift FROM reports)
    GROUP BY vehicle_id, shift
    HAVING ended >= began + INTERVAL 10 MINUTE
), lacking AS (
    SELECT vehicle_id, 'register' AS event, began AS updated_at
    FROM shifts s
    WHERE NOT EXISTS (FROM register_events r
        WHERE r.vehicle_id = s.vehicle_id AND registed_at BETWEEN began - INTERVAL 1 HOUR AND ended)
    UNION ALL
    SELECT vehicle_id, 'deregister', ended
    FROM shifts s
    WHERE ended < (SELECT max(date) FROM update_events) AND NOT EXISTS (FROM deregister_events d
        WHERE d.vehicle_id = s.vehicle_id AND deregisted_at BETWEEN began AND ended + INTERVAL 1 HOUR)
)
SELECT vehicle_id, event, updated_at AS event_at, min(date) AS date, min(organization_id) AS organization_id
FROM lacking JOIN reports USING (vehicle_id, updated_at)
GROUP BY ALL
