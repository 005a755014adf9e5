SELECT organization_id, time_bucket(INTERVAL 5 MINUTE, updated_at) - to_minutes(back) AS window_start,
    count(*) AS updates, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM update_events)
WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL AND organization_id IS NOT NULL
GROUP BY ALL
