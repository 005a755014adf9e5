SELECT r.vehicle_id, registed_at, min(updated_at) AS first_update_at, min(updated_at) IS NULL AS silent
FROM register_events r
LEFT JOIN update_events u
    ON u.vehicle_id = r.vehicle_id AND updated_at BETWEEN registed_at AND registed_at + INTERVAL 300 SECOND
WHERE r.vehicle_id IS NOT NULL AND registed_at IS NOT NULL
GROUP BY r.vehicle_id, registed_at
