-- uses: stored_events
SELECT table_name, date, count(*) AS row_count,
    count(*) FILTER (id IS NULL OR id = '') AS missing_id,
    count(*) FILTER (event_at IS NULL) AS missing_time,
    count(*) FILTER (organization_id IS NULL OR organization_id = '') AS missing_organization,
    count(*) - count(DISTINCT (id, event_at, start, finish, lat, long, organization_id)) AS repeated,
    count(*) FILTER (CASE
        WHEN table_name = 'update_events' THEN lat IS NULL OR long IS NULL OR isnan(lat) OR isnan(long)
            OR abs(lat) > 90 OR abs(long) > 180 OR (lat = 0 AND long = 0)
        WHEN table_name IN ('create_events', 'delete_events') THEN start IS NULL OR finish IS NULL OR finish < start
    END) AS bad_payload
FROM stored_events
GROUP BY table_name, date
