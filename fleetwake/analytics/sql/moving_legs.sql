-- The legs that show driving.
-- uses: vehicle_legs
FROM vehicle_legs WHERE seconds <= 600 AND speed_mps BETWEEN 1 AND 50
