-- uses: stored_events
SELECT table_name, (date - event_at::DATE)::INT AS lag_days, count(*) AS events, count(DISTINCT id) AS distinct_ids,
    sum(count(*)) OVER (PARTITION BY table_name ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY table_name)
        AS cumulative_share
FROM stored_events
WHERE event_at IS NOT NULL
GROUP BY table_name, lag_days
