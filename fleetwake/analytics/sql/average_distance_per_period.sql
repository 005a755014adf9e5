-- uses: live_periods, measured_positions
SELECT operating_period_id, p.organization_id, count(DISTINCT vehicle_id) AS vehicles,
    coalesce(sum(driven_meters), 0) AS total_meters, total_meters / nullif(vehicles, 0) AS average_meters
FROM live_periods p
LEFT JOIN measured_positions m ON m.organization_id = p.organization_id
    AND date_trunc('second', updated_at) BETWEEN date_trunc('second', start) AND date_trunc('second', finish)
GROUP BY operating_period_id, p.organization_id
