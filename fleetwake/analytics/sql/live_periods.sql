-- The latest version of each period that was never deleted.
FROM create_events ANTI JOIN delete_events USING (operating_period_id)
WHERE operating_period_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY operating_period_id ORDER BY created_at DESC NULLS LAST,
    start DESC NULLS LAST, finish DESC NULLS LAST, organization_id DESC NULLS LAST)
