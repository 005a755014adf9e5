-- Every usable report with the metres since its vehicle's previous one.
SELECT * EXCLUDE (from_lat, from_long),
    12742000 * asin(sqrt(greatest(0, least(1, sin(radians(lat - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(long - from_long) / 2) ^ 2)))) AS driven_meters
FROM (
    SELECT *,
        coalesce(nullif(lag(lat) OVER track, 0), lat) AS from_lat,
        coalesce(nullif(lag(long) OVER track, 0), long) AS from_long
    FROM update_events
    WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(lat) AND isfinite(long)
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY updated_at, lat, long, date, organization_id NULLS FIRST)
)
