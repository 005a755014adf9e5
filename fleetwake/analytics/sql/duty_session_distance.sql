-- uses: vehicle_duty_sessions, vehicle_legs
SELECT vehicle_id, started_at, ended_at,
    (SELECT count(*) FROM vehicle_fixes f WHERE f.vehicle_id = s.vehicle_id
        AND updated_at >= started_at AND updated_at <= coalesce(ended_at, 'infinity')) AS fixes,
    (SELECT coalesce(sum(meters), 0) FROM vehicle_legs l WHERE l.vehicle_id = s.vehicle_id
        AND previous_at >= started_at AND updated_at <= coalesce(ended_at, 'infinity')) AS driven_meters
FROM vehicle_duty_sessions s
