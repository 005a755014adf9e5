-- uses: valid_reports
SELECT organization_id, date, count(*) AS fixes, count(DISTINCT [floor(lat * 1000), floor(long * 1000)]) AS cells
FROM valid_reports
WHERE organization_id IS NOT NULL
GROUP BY organization_id, ROLLUP (date)
