-- uses: source_lines
WITH counts AS (
    SELECT night::DATE AS date,
        (SELECT count(*) FROM event_lines WHERE starts_with(object_key, 'data/' || night::DATE)) AS line_count,
        (SELECT count(*) FROM source_lines s WHERE s.date = night AND reason <> 'no_event') AS malformed,
        (SELECT count(*) FROM source_lines s WHERE s.date = night AND reason IS NULL) AS accepted
    FROM generate_series(DATE '2019-06-01', DATE '2019-06-04', INTERVAL 1 DAY) nights(night)
)
SELECT date, CASE WHEN line_count = 0 THEN 'no_input' WHEN malformed > 0 THEN 'failed' ELSE 'loaded' END AS status,
    line_count, malformed AS malformed_lines, if(malformed = 0, accepted, 0) AS rows_written
FROM counts
