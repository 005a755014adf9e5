-- The events of one date: those that landed before its nightly run, and all of them.
-- uses: typed_events
SELECT unnest(if(landed_at < TIMESTAMP '2019-06-02 01:00:00', ['first', 'final'], ['final'])) AS run,
    date AS run_date, *
FROM typed_events
WHERE origin = 'source' AND date = DATE '2019-06-01'
