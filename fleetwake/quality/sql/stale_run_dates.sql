-- uses: stored_events, active_operating_periods, measured_positions
WITH duty AS (
    FROM stored_events WHERE table_name IN ('register_events', 'deregister_events')
), inside AS (
    SELECT p.date AS period_date, duty.table_name, duty.id, duty.event_at
    FROM duty JOIN active_operating_periods p ON date_trunc('second', duty.event_at) BETWEEN p.start AND p.finish
), findings AS (
    SELECT c.date, 'withdrawn' AS finding
    FROM create_events c JOIN delete_events d USING (operating_period_id)
    GROUP BY c.date, operating_period_id
    HAVING min(d.date) > c.date
    UNION ALL
    SELECT announced, 'late'
    FROM (SELECT DISTINCT date AS announced FROM create_events) JOIN duty e ON e.date > announced
    WHERE EXISTS (FROM inside i WHERE period_date = announced AND i.event_at = e.event_at)
        OR EXISTS (FROM inside i WHERE period_date = announced AND i.id = e.id AND i.table_name != e.table_name)
    UNION ALL
    SELECT date, 'displaced'
    FROM measured_positions
    QUALIFY lag(date) OVER (PARTITION BY vehicle_id ORDER BY updated_at, lat, long, date) > date
)
SELECT date, count(*) FILTER (finding = 'withdrawn') AS withdrawn_periods,
    count(*) FILTER (finding = 'late') AS late_duty_events,
    count(*) FILTER (finding = 'displaced') AS displaced_positions
FROM findings
GROUP BY date
