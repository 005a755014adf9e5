-- How many position reports each vehicle delivered on the run date, repeats included.
SELECT date, vehicle_id, count(*) AS updates
FROM update_events
WHERE date = :date
GROUP BY date, vehicle_id
