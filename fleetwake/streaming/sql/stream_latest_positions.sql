-- uses: valid_reports
SELECT vehicle_id, updated_at, lat, long, organization_id, count(*) OVER (PARTITION BY vehicle_id) AS fixes_seen
FROM valid_reports
QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id ORDER BY updated_at DESC, lat, long, organization_id NULLS LAST)
