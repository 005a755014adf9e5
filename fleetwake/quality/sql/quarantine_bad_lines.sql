-- uses: typed_events
SELECT object_key, line_no, line,
    coalesce(reason, if(event IN ('create', 'delete', 'register', 'deregister', 'update'), 'bad_time', 'unknown_event'))
        AS reason
FROM source_lines ANTI JOIN typed_events USING (object_key, line_no)
