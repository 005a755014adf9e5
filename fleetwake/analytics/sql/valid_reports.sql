-- The reports with a vehicle, a time and coordinates on the map.
FROM update_events
WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL
    AND abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0)
