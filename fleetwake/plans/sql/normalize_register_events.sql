-- uses: typed_events
SELECT id AS vehicle_id, date_trunc('second', event_at) AS registed_at, date, organization_id
FROM typed_events
WHERE origin = 'lake' AND table_name = 'register_events'
