-- What each run writes to the operations table, given "visible": the events loaded by the time of each run.
WITH cut AS (
    SELECT run, run_date, table_name, id, date, date_trunc('second', event_at) AS event_at,
        date_trunc('second', start) AS start, date_trunc('second', finish) AS finish
    FROM visible
)
SELECT c.run, c.date, d.id AS vehicle_id, c.id AS operating_period_id, c.start AS operation_start,
    CASE WHEN d.event_at < c.finish THEN d.event_at ELSE c.finish END AS operation_finish
FROM cut r
JOIN cut d ON d.run = r.run AND d.id = r.id
JOIN cut c ON c.run = r.run AND (r.event_at BETWEEN c.start AND c.finish OR d.event_at BETWEEN c.start AND c.finish)
WHERE r.table_name = 'register_events' AND d.table_name = 'deregister_events'
    AND c.table_name = 'create_events' AND c.date = c.run_date
    AND NOT EXISTS (FROM cut x WHERE x.table_name = 'delete_events' AND x.run = c.run AND x.id = c.id)
