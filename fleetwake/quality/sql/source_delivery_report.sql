SELECT night::DATE AS date, count(line) > 0 AS has_input, count(DISTINCT object_key) AS objects,
    count(line) AS line_count, coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes,
    count(DISTINCT object_key) FILTER (landed_at >= night + INTERVAL 25 HOUR) AS late_objects,
    max(landed_at) AS last_landed_at
FROM generate_series(DATE '2019-05-31', DATE '2019-06-05', INTERVAL 1 DAY) nights(night)
LEFT JOIN event_lines ON starts_with(object_key, 'data/' || night::DATE)
GROUP BY night
