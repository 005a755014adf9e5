-- uses: vehicle_fixes
WITH present AS (
    SELECT vehicle_id,
        time_bucket(INTERVAL 15 MINUTE, updated_at + INTERVAL 15 MINUTE - INTERVAL 1 MICROSECOND) AS snapshot_at,
        arg_max(lat, updated_at) AS lat, arg_max(long, updated_at) AS long
    FROM vehicle_fixes
    WHERE updated_at > snapshot_at - INTERVAL 5 MINUTE
    GROUP BY vehicle_id, snapshot_at
), neighbours AS (
    SELECT snapshot_at, a.vehicle_id, b.vehicle_id AS neighbor_id,
        12742000 * asin(sqrt(greatest(0, least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2)))) AS meters
    FROM present a JOIN present b USING (snapshot_at)
    WHERE a.vehicle_id <> b.vehicle_id AND meters <= 5000
)
SELECT snapshot_at, vehicle_id,
    row_number() OVER (PARTITION BY snapshot_at, vehicle_id ORDER BY round(meters), neighbor_id)::INT AS place,
    neighbor_id, meters
FROM neighbours
QUALIFY place <= 3
