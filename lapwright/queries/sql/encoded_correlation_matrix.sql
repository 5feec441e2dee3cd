WITH cells AS MATERIALIZED (
    SELECT * FROM (SELECT row_number() OVER () AS lap, COLUMNS(*)::DOUBLE FROM ${encoded_laps})
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (lap))))),
points AS (
    SELECT a.name AS column_a, b.name AS column_b, if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM cells a JOIN cells b USING (lap))
SELECT column_a, column_b, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM points
GROUP BY column_a, column_b
