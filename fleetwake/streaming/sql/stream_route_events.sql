-- uses: typed_events
SELECT table_name, id, event_at, start, finish, lat, long, date, organization_id FROM typed_events WHERE origin = 'lake'
