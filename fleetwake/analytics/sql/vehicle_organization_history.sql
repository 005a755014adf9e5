WITH observed AS (
    SELECT vehicle_id, updated_at, min(organization_id) AS organization_id
    FROM update_events
    WHERE vehicle_id IS NOT NULL AND updated_at IS NOT NULL AND organization_id IS NOT NULL
    GROUP BY vehicle_id, updated_at
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY updated_at)
        - row_number() OVER (PARTITION BY vehicle_id, organization_id ORDER BY updated_at) AS run
    FROM observed
)
SELECT vehicle_id, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY vehicle_id ORDER BY min(updated_at)) AS valid_to,
    organization_id, count(*) AS observations
FROM numbered
GROUP BY vehicle_id, organization_id, run
