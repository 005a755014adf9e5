-- uses: stored_events, lake_rows
WITH events AS (
    SELECT *, lower(trim(organization_id, ' ')) = 'org-quillbeck' AS is_named
    FROM (
        SELECT table_name, date, id, organization_id,
            id IS NOT NULL AND event_at IS NOT NULL AND isfinite(lat) AND isfinite(long) AS is_position
        FROM stored_events
        UNION ALL
        SELECT 'raw_events', date, id, organization_id, false FROM lake_rows WHERE event <> ''
    )
), judged AS (
    SELECT *, coalesce(is_named, id IS NOT NULL AND bool_and(is_named) OVER (PARTITION BY id), false) AS erased
    FROM events
)
SELECT table_name, date, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT id) FILTER (NOT erased) AS ids_after
FROM (FROM judged UNION ALL SELECT * REPLACE ('vehicle_position_data' AS table_name) FROM judged WHERE is_position)
GROUP BY table_name, date
