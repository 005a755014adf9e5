-- uses: source_lines
SELECT date, event, event_on, event_at, organization_id, id, start, finish, lat, lng, location_at
FROM source_lines
WHERE reason IS NULL AND date BETWEEN DATE '2019-06-01' AND DATE '2019-06-04'
