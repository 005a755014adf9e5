-- uses: vehicle_legs
WITH jumps AS (FROM vehicle_legs WHERE meters > 200 AND speed_mps > 50)
SELECT a.vehicle_id, a.updated_at, a.lat, a.long, a.meters AS meters_in, b.meters AS meters_out
FROM jumps a JOIN jumps b ON b.vehicle_id = a.vehicle_id AND b.previous_at = a.updated_at
