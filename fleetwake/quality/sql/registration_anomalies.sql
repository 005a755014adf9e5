-- uses: duty_events
SELECT vehicle_id, event_at, 'double_register' AS anomaly, previous_at
FROM duty_events WHERE is_register AND after_register
UNION ALL
SELECT vehicle_id, event_at, 'stray_deregister', previous_at
FROM duty_events WHERE NOT is_register AND after_register IS NOT TRUE
UNION ALL
SELECT vehicle_id, event_at, 'left_open', previous_at
FROM duty_events WHERE is_register AND next_at IS NULL
