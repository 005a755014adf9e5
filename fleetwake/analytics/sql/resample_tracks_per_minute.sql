-- uses: vehicle_legs
SELECT vehicle_id, updated_at AS minute_at, lat, long, false AS interpolated
FROM vehicle_fixes
WHERE updated_at = date_trunc('minute', updated_at)
UNION ALL
SELECT vehicle_id, minute_at,
    previous_lat + (lat - previous_lat) * date_diff('microsecond', previous_at, minute_at) / 1e6 / seconds,
    previous_long + (long - previous_long) * date_diff('microsecond', previous_at, minute_at) / 1e6 / seconds,
    true
FROM (
    SELECT *, unnest(range(date_trunc('minute', previous_at), updated_at, INTERVAL 1 MINUTE)) AS minute_at
    FROM vehicle_legs
    WHERE seconds <= 300
)
WHERE minute_at > previous_at
