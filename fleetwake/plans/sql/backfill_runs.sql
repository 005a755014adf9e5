-- The events that each night of a backfill has loaded.
-- uses: typed_events
SELECT night::DATE AS run, night::DATE AS run_date, typed_events.*
FROM generate_series(DATE '2019-06-01', DATE '2019-06-04', INTERVAL 1 DAY) nights(night)
JOIN typed_events ON origin = 'source' AND date BETWEEN DATE '2019-06-01' AND night
