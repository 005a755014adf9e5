-- uses: vehicle_fixes
WITH RECURSIVE located AS MATERIALIZED (
    SELECT *, floor(lat)::INT AS region_lat, floor(long)::INT AS region_long
    FROM vehicle_fixes
    QUALIFY count(*) OVER (PARTITION BY region_lat, region_long) >= 100
), points AS (
    SELECT 0 AS pass, region_lat, region_long,
        row_number() OVER (PARTITION BY region_lat, region_long
            ORDER BY count(*) DESC, floor(lat * 100), floor(long * 100))::INT AS point_no,
        avg(lat) AS y, avg(long) AS x, 0::BIGINT AS fixes
    FROM located
    GROUP BY region_lat, region_long, floor(lat * 100), floor(long * 100)
    QUALIFY point_no <= 4
    UNION ALL
    SELECT pass + 1, region_lat, region_long, point_no,
        coalesce(avg(lat) FILTER (joins), y), coalesce(avg(long) FILTER (joins), x), count(*) FILTER (joins)
    FROM (
        SELECT *, 1 = row_number() OVER (PARTITION BY vehicle_id, updated_at
            ORDER BY (lat - y) ^ 2 + ((long - x) * cos(radians(region_lat + 0.5))) ^ 2, point_no) AS joins
        FROM points JOIN located USING (region_lat, region_long)
        WHERE pass < 10
    )
    GROUP BY pass, region_lat, region_long, point_no, y, x
)
SELECT region_lat, region_long, point_no, y AS lat, x AS long, fixes FROM points WHERE pass = 10
