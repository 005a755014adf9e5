-- The events seen by runs of the operations table, on a date's own night or in hindsight.
-- uses: stored_events
SELECT {'date': run_date, 'hindsight': hindsight} AS run, run_date, stored_events.*
FROM unnest(['2019-05-22', '2019-05-25', '2019-05-26', '2019-05-27', '2019-05-28']::DATE[]) dates(run_date)
JOIN unnest([false, true]) passes(hindsight) ON true
JOIN stored_events ON table_name <> 'update_events' AND (hindsight OR date <= run_date)
