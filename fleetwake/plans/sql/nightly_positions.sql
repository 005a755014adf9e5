-- Every usable report with its metres as measured on its own night, when later dates were not loaded.
SELECT date, vehicle_id, updated_at, lat, long,
    12742000 * asin(sqrt(greatest(0, least(1, sin(radians(lat - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(long - from_long) / 2) ^ 2)))) AS driven_meters
FROM (
    SELECT *,
        coalesce(nullif(lag(lat) OVER track, 0), lat) AS from_lat,
        coalesce(nullif(lag(long) OVER track, 0), long) AS from_long
    FROM (SELECT DISTINCT date AS night FROM update_events) JOIN update_events ON date <= night
    WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(lat) AND isfinite(long)
    WINDOW track AS (PARTITION BY night, vehicle_id ORDER BY updated_at, lat, long, date)
)
WHERE date = night
