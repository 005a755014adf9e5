-- The event tables after one date of the source has replaced that date in them.
-- uses: typed_events, stored_events
WITH delivered AS (FROM typed_events WHERE origin = 'source' AND date = DATE '2019-06-01')
SELECT 1 AS run, DATE '2019-06-01' AS run_date, *
FROM (FROM delivered UNION ALL BY NAME FROM stored_events ANTI JOIN delivered USING (table_name, date))
