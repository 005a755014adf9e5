SELECT operating_period_id, date_trunc('second', created_at) AS created_at, date_trunc('second', start) AS start,
    date_trunc('second', finish) AS finish, date, organization_id
FROM create_events ANTI JOIN delete_events USING (operating_period_id)
