-- uses: measured_positions
SELECT vehicle_id, date, count(*) AS positions, sum(driven_meters) AS driven_meters,
    count(*) FILTER (date >= DATE '2019-05-22' OR coalesce(leads_to >= DATE '2019-05-22', true)) AS rows_left
FROM (
    SELECT *, lead(greatest(date, updated_at::DATE)) OVER (
        PARTITION BY vehicle_id ORDER BY updated_at, lat, long, date) AS leads_to
    FROM measured_positions
)
GROUP BY vehicle_id, date
