-- uses: live_periods, vehicle_duty_sessions
SELECT operating_period_id, vehicle_id, count(*) AS sessions,
    sum(date_diff('microsecond', came_on, went_off)) / 1e6 AS duty_seconds,
    min(came_on) AS first_on, max(went_off) AS last_off
FROM (
    SELECT *, greatest(start, started_at) AS came_on, least(finish, coalesce(ended_at, finish)) AS went_off
    FROM live_periods JOIN vehicle_duty_sessions USING (organization_id)
    WHERE start IS NOT NULL AND finish IS NOT NULL
)
WHERE came_on < went_off
GROUP BY operating_period_id, vehicle_id
