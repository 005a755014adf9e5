-- uses: vehicle_fixes
SELECT vehicle_id, updated_at::DATE AS event_day, count(*) AS points, min(updated_at) AS started_at,
    max(updated_at) AS ended_at, list([long, lat] ORDER BY updated_at) AS coordinates
FROM (
    FROM vehicle_fixes
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id, date_trunc('minute', updated_at) ORDER BY updated_at)
)
GROUP BY vehicle_id, event_day
HAVING points >= 2
