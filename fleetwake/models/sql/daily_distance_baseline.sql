-- The vehicle-days that are forecast, with their vehicle's mean over the training days as a baseline.
-- uses: moving_legs
WITH days AS (
    SELECT vehicle_id, updated_at::DATE AS event_day, sum(meters) AS meters FROM moving_legs GROUP BY ALL
), ahead AS (
    SELECT vehicle_id, DATE '2019-05-25' + unnest([0, 1, 2, 3]) AS event_day, sum(meters) / 10 AS predicted_meters
    FROM days
    WHERE days.event_day BETWEEN DATE '2019-05-15' AND DATE '2019-05-24'
    GROUP BY vehicle_id
)
SELECT vehicle_id, event_day, coalesce(meters, 0) AS actual_meters, predicted_meters
FROM ahead LEFT JOIN days USING (vehicle_id, event_day)
