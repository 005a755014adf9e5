-- uses: vehicle_fixes
WITH RECURSIVE located AS MATERIALIZED (
    SELECT *, [floor(lat * 200)::INT, floor(long * 200)::INT] AS cell FROM vehicle_fixes
), depots AS (
    SELECT cell
    FROM (SELECT arg_min(cell, updated_at) AS cell FROM located GROUP BY vehicle_id, updated_at::DATE)
    GROUP BY cell
    HAVING count(*) >= 3
), visits AS (
    FROM located QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY vehicle_id ORDER BY updated_at)
), moves AS (
    SELECT cell AS one, lead(cell) OVER track AS other,
        ceil(date_diff('microsecond', updated_at, lead(updated_at) OVER track) / 1e6)::BIGINT AS duration
    FROM visits
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY updated_at)
    QUALIFY duration <= 600
), links AS MATERIALIZED (
    SELECT one, other, list_sort(list(duration))[(count(*) + 1) // 2] AS duration
    FROM moves
    GROUP BY one, other
    HAVING count(*) >= 3
), best(cell, seconds) USING KEY (cell) AS (
    SELECT cell, 0::BIGINT FROM depots
    UNION ALL
    SELECT other, min(best.seconds + duration)
    FROM best JOIN links ON one = best.cell LEFT JOIN recurring.best known ON known.cell = other
    WHERE known.seconds IS NULL OR best.seconds + duration < known.seconds
    GROUP BY other
)
SELECT cell[1] AS cell_row, cell[2] AS cell_col, seconds FROM best
