WITH cells AS (
    UNPIVOT (SELECT valid_lap AS is_valid, COLUMNS(*) IS NULL FROM ${build_featured_laps})
    ON COLUMNS(* EXCLUDE (is_valid)) INTO NAME column_name VALUE is_null)
SELECT column_name, count(*) FILTER (is_null) AS null_rows, count(*) FILTER (is_null AND is_valid) AS null_valid_rows,
    row_number() OVER (ORDER BY null_rows DESC, column_name) AS null_rank
FROM cells
GROUP BY column_name
