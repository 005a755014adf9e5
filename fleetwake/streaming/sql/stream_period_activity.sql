-- uses: live_periods
SELECT operating_period_id, count(*) AS updates, count(DISTINCT vehicle_id) AS vehicles,
    max(updated_at) AS last_update_at
FROM live_periods JOIN update_events USING (organization_id)
WHERE vehicle_id IS NOT NULL
    AND date_trunc('second', updated_at) BETWEEN date_trunc('second', start) AND date_trunc('second', finish)
GROUP BY operating_period_id
