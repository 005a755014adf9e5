-- The journeys whose destination is predicted, with their origin's commonest training destination as a baseline.
-- uses: vehicle_journeys
WITH commonest AS (
    SELECT from_row, from_col, to_row AS usual_row, to_col AS usual_col
    FROM vehicle_journeys
    WHERE reached_at < DATE '2019-05-25'
    GROUP BY from_row, from_col, to_row, to_col
    QUALIFY 1 = row_number() OVER (PARTITION BY from_row, from_col ORDER BY count(*) DESC, to_row, to_col)
)
SELECT vehicle_id, left_at, to_row AS actual_row, to_col AS actual_col,
    coalesce(usual_row, from_row) AS predicted_row, coalesce(usual_col, from_col) AS predicted_col
FROM vehicle_journeys LEFT JOIN commonest USING (from_row, from_col)
WHERE left_at >= DATE '2019-05-25'
