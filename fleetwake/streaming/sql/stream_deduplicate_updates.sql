SELECT DISTINCT vehicle_id, updated_at, lat, long
FROM update_events
WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL
