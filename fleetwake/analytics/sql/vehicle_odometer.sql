-- uses: daily_driven_distance
WITH calendar AS (
    SELECT vehicle_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS today
    FROM daily_driven_distance
    GROUP BY vehicle_id
)
SELECT vehicle_id, today AS date, sum(if(d.date = today, driven_meters, 0)) AS day_meters,
    sum(if(d.date >= today - 6, driven_meters, 0)) AS week_meters, sum(driven_meters) AS odometer_meters
FROM calendar JOIN daily_driven_distance d USING (vehicle_id)
WHERE d.date <= today
GROUP BY vehicle_id, today
