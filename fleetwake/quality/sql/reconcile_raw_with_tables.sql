-- uses: typed_events, stored_events, table_names
WITH sides AS (
    SELECT origin, date, table_name, id, date_trunc('second', COLUMNS(['event_at', 'start', 'finish'])), lat, long,
        organization_id
    FROM (FROM typed_events UNION ALL BY NAME SELECT 'table' AS origin, * FROM stored_events)
), lake AS (
    SELECT * EXCLUDE (origin) FROM sides WHERE origin = 'lake'
), kept AS (
    SELECT * EXCLUDE (origin) FROM sides WHERE origin = 'table'
), verdicts AS (
    SELECT date, table_name, 'matched' AS verdict FROM (FROM lake INTERSECT ALL FROM kept)
    UNION ALL SELECT date, table_name, 'only_raw' FROM (FROM lake EXCEPT ALL FROM kept)
    UNION ALL SELECT date, table_name, 'only_table' FROM (FROM kept EXCEPT ALL FROM lake)
)
SELECT date, table_name, count(*) FILTER (verdict = 'matched') AS matched,
    count(*) FILTER (verdict = 'only_raw') AS only_raw, count(*) FILTER (verdict = 'only_table') AS only_table
FROM (SELECT DISTINCT date FROM raw_events)
JOIN table_names ON ends_with(table_name, '_events')
LEFT JOIN verdicts USING (date, table_name)
GROUP BY date, table_name
