-- The box plot of "v" for each dimension and label of "points".
WITH boxes AS (
    SELECT dimension, label, count(v) AS n,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM points GROUP BY ALL),
judged AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM boxes JOIN points USING (dimension, label) WHERE v IS NOT NULL)
SELECT dimension, label, n, q1, median, q3, least(q1, min(v) FILTER (inside)) AS whisker_low,
    greatest(q3, max(v) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY dimension, label, n, q1, median, q3
