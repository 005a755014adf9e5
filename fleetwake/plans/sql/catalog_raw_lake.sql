-- uses: lake_rows
SELECT date, event, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT organization_id) AS organizations,
    count(*) FILTER (lat IS NOT NULL AND lng IS NOT NULL) AS with_location
FROM lake_rows
WHERE event <> ''
GROUP BY date, event
