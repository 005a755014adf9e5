-- The sessions whose length is predicted, with their vehicle's training median as a baseline.
-- uses: vehicle_duty_sessions
WITH used AS (
    FROM vehicle_duty_sessions WHERE duration_seconds BETWEEN 60 AND 43200
), training AS (
    FROM used WHERE ended_at < DATE '2019-05-25'
)
SELECT vehicle_id, started_at, duration_seconds AS actual_seconds,
    coalesce(usual, (SELECT median(duration_seconds) FROM training)) AS predicted_seconds
FROM used LEFT JOIN (SELECT vehicle_id, median(duration_seconds) AS usual FROM training GROUP BY ALL) USING (vehicle_id)
WHERE started_at >= DATE '2019-05-25'
