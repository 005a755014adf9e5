-- uses: lake_rows
SELECT * EXCLUDE (date), min(date) AS date, count(*) AS copies FROM lake_rows GROUP BY ALL
