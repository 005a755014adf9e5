-- uses: live_periods, on_duty_fleet_timeline
WITH steps AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY organization_id ORDER BY changed_at) AS next_at
    FROM on_duty_fleet_timeline
), shared AS (
    SELECT p.*, coalesce(on_duty, 0) AS vehicles, date_diff('microsecond', start, finish) AS whole,
        if(vehicles > 0, date_diff('microsecond', greatest(start, changed_at), least(finish, next_at)), 0) AS part
    FROM live_periods p
    LEFT JOIN steps s ON s.organization_id = p.organization_id AND changed_at < finish AND next_at > start
    WHERE start < finish
)
SELECT operating_period_id, start, finish, organization_id, max(vehicles) AS peak_vehicles,
    sum(vehicles * (part / whole)) AS mean_vehicles, (whole - sum(part)) / 1e6 AS unstaffed_seconds
FROM shared
GROUP BY operating_period_id, start, finish, organization_id, whole
