-- uses: typed_events
SELECT id AS vehicle_id, date_trunc('second', event_at) AS updated_at, lat, long, date, organization_id
FROM typed_events
WHERE origin = 'lake' AND table_name = 'update_events'
