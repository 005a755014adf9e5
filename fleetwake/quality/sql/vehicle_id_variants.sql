SELECT *, first_value(vehicle_id) OVER alike AS usual_id, first_value(reports) OVER alike AS usual_reports
FROM (SELECT vehicle_id, count(*) AS reports FROM update_events GROUP BY vehicle_id)
WINDOW alike AS (PARTITION BY lower(trim(vehicle_id, ' ')) ORDER BY reports DESC, vehicle_id)
QUALIFY vehicle_id <> usual_id
