-- uses: vehicle_fixes
WITH RECURSIVE served AS MATERIALIZED (
    SELECT floor(lat * 200)::INT AS cell_row, floor(long * 200)::INT AS cell_col, count(*) AS fixes
    FROM vehicle_fixes
    GROUP BY ALL
    HAVING fixes >= 3
), links AS MATERIALIZED (
    SELECT [a.cell_row, a.cell_col] AS one, [b.cell_row, b.cell_col] AS other
    FROM served a
    JOIN served b ON b.cell_row BETWEEN a.cell_row - 1 AND a.cell_row + 1 AND abs(a.cell_col - b.cell_col) <= 1
), reached AS (
    SELECT one AS cell, one AS area FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, area FROM reached JOIN links ON one = cell AND other > area
)
SELECT served.*, area[1] AS area_row, area[2] AS area_col, count(*) OVER (PARTITION BY area) AS area_cells
FROM served JOIN (SELECT cell, min(area) AS area FROM reached GROUP BY cell) ON cell = [cell_row, cell_col]
