-- uses: vehicle_legs
SELECT vehicle_id, updated_at::DATE AS event_day,
    sum(if(state = 'moving', seconds, 0)) AS moving_seconds, sum(if(state = 'idle', seconds, 0)) AS idle_seconds,
    sum(if(state = 'moving', meters, 0)) AS moving_meters, count(*) FILTER (state = 'unreliable') AS unreliable_legs
FROM (
    SELECT *,
        if(seconds > 600 OR speed_mps > 50, 'unreliable', if(speed_mps < 1, 'idle', 'moving')) AS state
    FROM vehicle_legs
)
GROUP BY ALL
