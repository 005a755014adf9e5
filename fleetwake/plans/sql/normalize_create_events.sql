-- uses: typed_events
SELECT id AS operating_period_id, date_trunc('second', event_at) AS created_at,
    date_trunc('second', start) AS start, date_trunc('second', finish) AS finish, date, organization_id
FROM typed_events
WHERE origin = 'lake' AND table_name = 'create_events'
