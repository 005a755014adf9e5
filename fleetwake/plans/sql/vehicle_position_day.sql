-- uses: nightly_positions
SELECT * REPLACE (date_trunc('second', updated_at) AS updated_at) FROM nightly_positions WHERE date = DATE '2019-05-22'
