-- uses: vehicle_stops
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY arrived_at, vehicle_id) AS stop FROM vehicle_stops
), links AS MATERIALIZED (
    SELECT a.stop AS one, b.stop AS other
    FROM numbered a JOIN numbered b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 12742000 * asin(sqrt(greatest(0, least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2)))) <= 75
), reached AS (
    SELECT one AS stop, one AS place FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, place FROM reached JOIN links ON one = stop AND other > place
)
SELECT arg_min(arrived_at, stop) AS first_arrival, arg_min(vehicle_id, stop) AS first_vehicle_id,
    arg_min(lat, stop) AS lat, arg_min(long, stop) AS long, count(*) AS stops, count(DISTINCT vehicle_id) AS vehicles
FROM numbered JOIN (SELECT stop, min(place) AS place FROM reached GROUP BY stop) USING (stop)
GROUP BY place
HAVING stops >= 3
