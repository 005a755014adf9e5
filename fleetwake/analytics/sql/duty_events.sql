-- Each vehicle's different registers and deregisters, with what came before and after.
SELECT *, lag(is_register) OVER track AS after_register, lag(event_at) OVER track AS previous_at,
    lead(event_at) OVER track AS next_at
FROM (
    SELECT vehicle_id, registed_at AS event_at, true AS is_register FROM register_events
    UNION
    SELECT vehicle_id, deregisted_at, false FROM deregister_events
)
WHERE vehicle_id IS NOT NULL AND event_at IS NOT NULL
WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_at, is_register DESC)
