-- The events of the source and of the lake that can reach an event table, with their times in UTC.
-- uses: source_lines, lake_rows
WITH known AS (
    SELECT * REPLACE (
        if(event IN ('create', 'delete'), start, NULL) AS start,
        if(event IN ('create', 'delete'), finish, NULL) AS finish,
        if(event = 'update', lat, NULL) AS lat, if(event = 'update', lng, NULL) AS lng)
    FROM (
        SELECT 'source' AS origin, * FROM source_lines WHERE reason IS NULL
        UNION ALL BY NAME
        SELECT 'lake' AS origin, * FROM lake_rows
    )
    WHERE event IN ('create', 'delete', 'register', 'deregister', 'update')
), readable AS (
    SELECT written,
        try_cast(written[1:19] AS TIMESTAMP)
            + to_microseconds(rpad(regexp_extract(written, '\.(\d+)', 1), 6, '0')::BIGINT)
            - coalesce(try_cast(ltrim(regexp_extract(written, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
            AS instant
    FROM (SELECT DISTINCT unnest([event_at, start, finish]) AS written FROM known)
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
)
SELECT origin, object_key, line_no, landed_at, date, event || '_events' AS table_name, id,
    a.instant AS event_at, s.instant AS start, f.instant AS finish, lat, lng AS long, organization_id
FROM known
LEFT JOIN readable a ON a.written = known.event_at
LEFT JOIN readable s ON s.written = known.start
LEFT JOIN readable f ON f.written = known.finish
WHERE (known.event_at IS NULL OR a.instant IS NOT NULL)
    AND (known.start IS NULL OR s.instant IS NOT NULL)
    AND (known.finish IS NULL OR f.instant IS NOT NULL)
