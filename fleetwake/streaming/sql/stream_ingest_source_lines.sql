-- uses: source_lines
SELECT date, event, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM source_lines
WHERE reason IS NULL AND date IS NOT NULL
GROUP BY date, event
