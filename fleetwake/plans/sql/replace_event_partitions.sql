-- uses: typed_events, stored_events
WITH routed AS (FROM typed_events WHERE origin = 'lake')
SELECT table_name, date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    date_trunc('second', max(event_at)) AS latest_at, replaced
FROM (
    SELECT table_name, date, id, event_at, true AS replaced FROM routed
    UNION ALL
    SELECT table_name, date, id, event_at, false FROM stored_events ANTI JOIN routed USING (table_name, date)
)
GROUP BY table_name, date, replaced
