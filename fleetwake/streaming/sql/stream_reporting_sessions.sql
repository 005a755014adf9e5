WITH marked AS (
    SELECT vehicle_id, updated_at, count(*) AS copies,
        updated_at > lag(updated_at) OVER (PARTITION BY vehicle_id ORDER BY updated_at) + INTERVAL 600 SECOND AS breaks
    FROM update_events
    WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY vehicle_id, updated_at
), spells AS (
    SELECT vehicle_id, min(updated_at) AS first_at, max(updated_at) AS last_at, sum(copies)::BIGINT AS updates
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY vehicle_id ORDER BY updated_at) AS spell FROM marked)
    GROUP BY vehicle_id, spell
)
SELECT *, date_diff('microsecond', last_at, lead(first_at) OVER track) / 1e6 AS silence_seconds
FROM spells
WINDOW track AS (PARTITION BY vehicle_id ORDER BY first_at)
