-- uses: vehicle_legs
SELECT vehicle_id, min(previous_at) AS arrived_at, max(updated_at) AS left_at,
    date_diff('microsecond', arrived_at, left_at) / 1e6 AS dwell_seconds, count(*) + 1 AS fixes,
    arg_min(previous_lat, updated_at) AS lat, arg_min(previous_long, updated_at) AS long
FROM (
    SELECT *, speed_mps < 1 AND seconds <= 600 AS still,
        count(*) FILTER (NOT still) OVER (PARTITION BY vehicle_id ORDER BY updated_at) AS run
    FROM vehicle_legs
)
WHERE still
GROUP BY vehicle_id, run
HAVING dwell_seconds >= 180
