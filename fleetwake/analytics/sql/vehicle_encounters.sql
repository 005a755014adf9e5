-- uses: vehicle_fixes
WITH present AS (
    SELECT vehicle_id, date_trunc('minute', updated_at) AS minute_at,
        arg_max(lat, updated_at) AS lat, arg_max(long, updated_at) AS long
    FROM vehicle_fixes
    GROUP BY vehicle_id, minute_at
), meetings AS (
    SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, minute_at,
        12742000 * asin(sqrt(greatest(0, least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2)))) AS meters
    FROM present a JOIN present b USING (minute_at)
    WHERE a.vehicle_id < b.vehicle_id AND meters <= 100
)
SELECT vehicle_a, vehicle_b, minute_at::DATE AS event_day, count(*) AS minutes, min(minute_at) AS first_minute,
    min(meters) AS closest_meters
FROM meetings
GROUP BY ALL
