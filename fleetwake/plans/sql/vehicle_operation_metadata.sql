-- uses: mapping_runs as visible, operations_of_runs
SELECT * EXCLUDE (run) FROM operations_of_runs WHERE date = DATE '2019-05-22' AND run.hindsight
