-- uses: daily_driven_distance
FROM daily_driven_distance
