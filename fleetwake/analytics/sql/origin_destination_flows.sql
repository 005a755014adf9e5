-- uses: vehicle_journeys
SELECT from_row, from_col, to_row, to_col, count(*) AS journeys, count(DISTINCT vehicle_id) AS vehicles,
    avg(seconds) AS mean_seconds
FROM vehicle_journeys
GROUP BY ALL
