-- uses: mapping_runs as visible, operations_of_runs
SELECT night::DATE AS date,
    count(*) FILTER (NOT run.hindsight) AS rows_before,
    count(*) FILTER (run.hindsight) AS rows_after,
    count(DISTINCT operating_period_id) FILTER (NOT run.hindsight) AS periods_before,
    count(DISTINCT operating_period_id) FILTER (run.hindsight) AS periods_after
FROM generate_series(DATE '2019-05-25', DATE '2019-05-28', INTERVAL 1 DAY) nights(night)
LEFT JOIN operations_of_runs ON operations_of_runs.date = night
GROUP BY night
