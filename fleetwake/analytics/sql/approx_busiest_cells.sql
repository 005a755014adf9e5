-- uses: valid_reports
SELECT floor(lat * 100)::INT AS cell_row, floor(long * 100)::INT AS cell_col, count(*) AS fixes,
    (sum(count(*)) OVER ())::BIGINT AS total_fixes
FROM valid_reports
GROUP BY cell_row, cell_col
QUALIFY fixes * 1000 >= total_fixes
