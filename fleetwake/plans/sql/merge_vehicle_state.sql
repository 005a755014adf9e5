-- uses: stored_events
WITH used AS (
    SELECT * RENAME (id AS vehicle_id)
    FROM stored_events
    WHERE id IS NOT NULL AND event_at IS NOT NULL AND (table_name IN ('register_events', 'deregister_events')
        OR (abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0)))
), duty AS (
    SELECT vehicle_id, replace(table_name, '_events', 'ed') AS status, event_at AS status_at
    FROM used
    WHERE table_name <> 'update_events'
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at DESC, table_name)
), seen AS (
    SELECT vehicle_id, event_at AS updated_at, lat, long
    FROM used
    WHERE table_name = 'update_events'
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id ORDER BY event_at DESC, lat, long)
)
SELECT vehicle_id, coalesce(status, 'unknown') AS status, status_at, updated_at, lat, long, first_date, last_date
FROM (SELECT vehicle_id, min(date) AS first_date, max(date) AS last_date FROM used GROUP BY vehicle_id)
LEFT JOIN duty USING (vehicle_id)
LEFT JOIN seen USING (vehicle_id)
