SELECT column_name, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    row_number() OVER (ORDER BY round(correlation, 9) DESC, column_name) AS correlation_rank
FROM (
    SELECT column_name, if(lap_time_seconds IS NULL, NULL, v) AS x, if(v IS NULL, NULL, lap_time_seconds) AS y
    FROM ${numeric_values})
GROUP BY column_name
