-- uses: vehicle_operation_metadata, vehicle_position_data
WITH spans AS (
    SELECT operating_period_id, vehicle_id, min(operation_start) AS operation_start,
        max(operation_finish) AS operation_finish
    FROM vehicle_operation_metadata
    WHERE operating_period_id IS NOT NULL
    GROUP BY operating_period_id, vehicle_id
)
SELECT spans.*, count(updated_at) AS positions, coalesce(sum(driven_meters), 0) AS driven_meters
FROM spans
LEFT JOIN vehicle_position_data p
    ON p.vehicle_id = spans.vehicle_id AND updated_at BETWEEN operation_start AND operation_finish
GROUP BY ALL
