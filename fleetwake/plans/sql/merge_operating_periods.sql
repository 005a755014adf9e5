-- uses: stored_events
SELECT id AS operating_period_id, if(table_name = 'create_events', 'active', 'deleted') AS status,
    event_at AS changed_at, start, finish, organization_id
FROM stored_events
WHERE table_name IN ('create_events', 'delete_events') AND id IS NOT NULL AND event_at IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY event_at DESC, table_name = 'delete_events' DESC,
    start DESC NULLS LAST, finish DESC NULLS LAST, organization_id DESC NULLS LAST)
