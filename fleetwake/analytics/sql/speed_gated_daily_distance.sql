-- uses: vehicle_fixes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, updated_at::DATE AS event_day,
        row_number() OVER (PARTITION BY vehicle_id, updated_at::DATE ORDER BY updated_at) AS step
    FROM vehicle_fixes
), walk AS (
    SELECT vehicle_id, event_day, step, updated_at AS from_at, lat AS from_lat, long AS from_long,
        1::BIGINT AS taken, 0::DOUBLE AS driven
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT vehicle_id, event_day, step, if(ok, updated_at, from_at), if(ok, lat, from_lat), if(ok, long, from_long),
        taken + ok::INT, driven + if(ok, meters, 0)
    FROM (
        SELECT n.*, walk.* EXCLUDE (vehicle_id, event_day, step),
            12742000 * asin(sqrt(greatest(0, least(1, sin(radians(lat - from_lat) / 2) ^ 2
                + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(long - from_long) / 2) ^ 2)))) AS meters,
            meters <= 50 * (date_diff('microsecond', from_at, updated_at) / 1e6) AS ok
        FROM walk
        JOIN numbered n ON n.vehicle_id = walk.vehicle_id AND n.event_day = walk.event_day AND n.step = walk.step + 1
    )
)
SELECT vehicle_id, event_day, max(taken) AS accepted, max(step) - max(taken) AS rejected, max(driven) AS driven_meters
FROM walk
GROUP BY vehicle_id, event_day
