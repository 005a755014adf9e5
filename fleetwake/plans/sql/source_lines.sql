-- The delivered lines that are not blank, with their fields and the reason why they are no event.
WITH documents AS (
    SELECT *,
        if(regexp_matches(object_key, '^data/\d{4}-\d\d-\d\d'), try_cast(object_key[6:15] AS DATE), NULL) AS date,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS document
    FROM event_lines
    WHERE starts_with(object_key, 'data/') AND trim(line, ' ') <> ''
)
SELECT *,
    document ->> '$.event' AS event, document ->> '$.on' AS event_on, document ->> '$.at' AS event_at,
    document ->> '$.organization_id' AS organization_id, document ->> '$.data.id' AS id,
    document ->> '$.data.start' AS start, document ->> '$.data.finish' AS finish,
    try_cast(document ->> '$.data.location.lat' AS DOUBLE) AS lat,
    try_cast(document ->> '$.data.location.lng' AS DOUBLE) AS lng,
    document ->> '$.data.location.at' AS location_at,
    CASE
        WHEN document IS NULL THEN 'not_json'
        WHEN NOT list_has_all(['NULL', 'VARCHAR'], json_type(document, ['$.event', '$.on', '$.at',
                '$.organization_id', '$.data.id', '$.data.start', '$.data.finish', '$.data.location.at']))
            OR NOT list_has_all(['NULL', 'OBJECT'], json_type(document, ['$.data', '$.data.location']))
            OR NOT list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'],
                json_type(document, ['$.data.location.lat', '$.data.location.lng'])) THEN 'wrong_type'
        WHEN coalesce(document ->> '$.event', '') = '' THEN 'no_event'
    END AS reason
FROM documents
