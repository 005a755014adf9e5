-- The ways from one stop to the next that take at most an hour.
-- uses: vehicle_stops
SELECT vehicle_id, left_at, lead(arrived_at) OVER track AS reached_at,
    floor(lat * 100)::INT AS from_row, floor(long * 100)::INT AS from_col,
    lead(from_row) OVER track AS to_row, lead(from_col) OVER track AS to_col,
    date_diff('microsecond', left_at, reached_at) / 1e6 AS seconds
FROM vehicle_stops
WINDOW track AS (PARTITION BY vehicle_id ORDER BY arrived_at)
QUALIFY seconds <= 3600
