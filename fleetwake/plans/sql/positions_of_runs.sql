-- What each run writes to the position table, given "visible": the events loaded by the time of each run.
SELECT run, date, id AS vehicle_id, date_trunc('second', event_at) AS updated_at, lat, long,
    12742000 * asin(sqrt(greatest(0, least(1, sin(radians(lat - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(long - from_long) / 2) ^ 2)))) AS driven_meters
FROM (
    SELECT *,
        coalesce(nullif(lag(lat) OVER track, 0), lat) AS from_lat,
        coalesce(nullif(lag(long) OVER track, 0), long) AS from_long
    FROM visible
    WHERE table_name = 'update_events' AND id IS NOT NULL AND event_at IS NOT NULL AND isfinite(lat) AND isfinite(long)
    WINDOW track AS (PARTITION BY run, id ORDER BY event_at, lat, long, date)
)
WHERE date = run_date
