-- uses: moving_legs
SELECT isodow(updated_at) >= 6 AS weekend, hour(updated_at)::INT AS hour_of_day, count(*) AS legs,
    sum(meters) / sum(seconds) AS mean_mps,
    list_sort(list(speed_mps))[(count(*) + 1) // 2] AS median_mps,
    list_sort(list(speed_mps))[(9 * count(*) + 9) // 10] AS p90_mps
FROM moving_legs
GROUP BY ALL
