-- uses: source_lines, lake_rows
WITH delivered AS (FROM source_lines WHERE reason IS NULL AND date IN (DATE '2019-05-31', DATE '2019-06-01'))
SELECT date, event, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, written
FROM (
    SELECT date, event, id, true AS written FROM delivered
    UNION ALL
    SELECT date, event, id, false FROM lake_rows ANTI JOIN delivered USING (date, event) WHERE event <> ''
)
GROUP BY date, event, written
