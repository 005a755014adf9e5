-- uses: vehicle_stops
WITH visits AS (
    SELECT *, floor(lat * 100)::INTEGER || ':' || floor(long * 100)::INTEGER AS cell
    FROM vehicle_stops
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY vehicle_id, arrived_at::DATE ORDER BY arrived_at)
), itineraries AS (
    SELECT vehicle_id, arrived_at::DATE AS event_day, list(cell ORDER BY arrived_at) AS stops FROM visits GROUP BY ALL
), routes AS (
    SELECT array_to_string(stops[first:last], '>') AS route, (last - first + 1)::INTEGER AS cells,
        count(DISTINCT (vehicle_id, event_day)) AS vehicle_days, count(DISTINCT vehicle_id) AS vehicles
    FROM (
        SELECT *, unnest(range(first + 2, len(stops) + 1)) AS last
        FROM (SELECT *, generate_subscripts(stops, 1) AS first FROM itineraries)
    )
    GROUP BY ALL
    HAVING vehicle_days >= 5
)
FROM routes r
WHERE NOT EXISTS (FROM routes longer WHERE longer.cells > r.cells AND longer.vehicle_days = r.vehicle_days
    AND contains('>' || longer.route || '>', '>' || r.route || '>'))
