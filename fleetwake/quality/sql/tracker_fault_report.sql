-- uses: position_spikes
WITH jumps AS (
    SELECT vehicle_id, count(*) AS found, count(*) FILTER (
        12742000 * asin(sqrt(greatest(0, least(1, sin(radians(long - previous_lat) / 2) ^ 2
            + cos(radians(previous_lat)) * cos(radians(long)) * sin(radians(lat - previous_long) / 2) ^ 2))))
        <= 50 * seconds) AS exchanged
    FROM position_spikes JOIN vehicle_legs USING (vehicle_id, updated_at, lat, long)
    GROUP BY vehicle_id
)
SELECT vehicle_id, count(*) AS reports, count(*) - count(updated_at) AS without_time,
    count(*) FILTER (updated_at::DATE > date + 1 OR updated_at::DATE < date - 30) AS wrong_clock,
    count(*) - count(*) FILTER (abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0)) AS off_map,
    coalesce(max(found), 0) AS spikes, coalesce(max(exchanged), 0) AS swapped
FROM update_events LEFT JOIN jumps USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
