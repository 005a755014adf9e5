-- uses: vehicle_duty_sessions
SELECT organization_id, changed_at,
    count(*) FILTER (started_at <= changed_at AND changed_at < coalesce(ended_at, 'infinity')) AS on_duty,
    count(*) FILTER (started_at = changed_at) - count(*) FILTER (ended_at = changed_at) AS net_change
FROM (SELECT DISTINCT organization_id, unnest([started_at, ended_at]) AS changed_at FROM vehicle_duty_sessions)
JOIN vehicle_duty_sessions USING (organization_id)
GROUP BY organization_id, changed_at
HAVING net_change <> 0
