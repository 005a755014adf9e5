-- uses: vehicle_fixes
SELECT *, date_diff('microsecond', previous_at, updated_at) / 1e6 AS seconds,
    12742000 * asin(sqrt(greatest(0, least(1, sin(radians(lat - previous_lat) / 2) ^ 2
        + cos(radians(previous_lat)) * cos(radians(lat)) * sin(radians(long - previous_long) / 2) ^ 2)))) AS meters,
    meters / seconds AS speed_mps
FROM (
    SELECT *, lag(updated_at) OVER track AS previous_at,
        lag(lat) OVER track AS previous_lat, lag(long) OVER track AS previous_long
    FROM vehicle_fixes
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY updated_at)
)
WHERE previous_at IS NOT NULL
