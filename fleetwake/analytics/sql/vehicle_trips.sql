-- uses: vehicle_legs
SELECT vehicle_id, trip_no, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS fixes,
    sum(if(seconds <= 600, meters, 0)) AS driven_meters,
    arg_min(lat, updated_at) AS start_lat, arg_min(long, updated_at) AS start_long,
    arg_max(lat, updated_at) AS end_lat, arg_max(long, updated_at) AS end_long
FROM (
    SELECT *,
        count(*) FILTER (seconds IS NULL OR seconds > 600) OVER (PARTITION BY vehicle_id ORDER BY updated_at) AS trip_no
    FROM vehicle_fixes LEFT JOIN vehicle_legs USING (vehicle_id, updated_at, lat, long)
)
GROUP BY vehicle_id, trip_no
