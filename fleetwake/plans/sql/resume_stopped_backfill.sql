-- uses: backfill_runs as visible, positions_of_runs
SELECT * EXCLUDE (run) FROM positions_of_runs
