-- The legs whose speed is predicted, with the training median of their start hour as a baseline.
-- uses: vehicle_legs
WITH used AS (
    SELECT *, hour(previous_at) AS start_hour
    FROM vehicle_legs
    WHERE seconds BETWEEN 10 AND 300 AND speed_mps BETWEEN 2 AND 50
), training AS (
    FROM used WHERE updated_at < DATE '2019-05-25'
)
SELECT vehicle_id, previous_at AS started_at, speed_mps AS actual_mps,
    coalesce(usual, (SELECT median(speed_mps) FROM training)) AS predicted_mps
FROM used LEFT JOIN (SELECT start_hour, median(speed_mps) AS usual FROM training GROUP BY ALL) USING (start_hour)
WHERE previous_at >= DATE '2019-05-25'
