-- uses: stored_events
SELECT table_name, date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    date_trunc('second', min(event_at)) AS earliest_at, date_trunc('second', max(event_at)) AS latest_at
FROM stored_events
GROUP BY table_name, date
