-- uses: moving_legs
SELECT vehicle_id, count(DISTINCT updated_at::DATE) AS active_days, sum(meters) / active_days AS meters_per_day,
    avg((hour(updated_at) < 12)::INT) AS morning_share, avg((isodow(updated_at) >= 6)::INT) AS weekend_share
FROM moving_legs
GROUP BY vehicle_id
HAVING count(*) >= 20
