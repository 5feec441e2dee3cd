SELECT dimension, label, count(*) AS samples, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE
        WHEN samples < 2 THEN NULL
        WHEN min(t) = max(t) THEN if(rmse < 1e-9, 1, 0)
        ELSE 1 - rmse * rmse / var_pop(t)
    END AS r2
FROM (
    SELECT unnest(['all', 'compound', 'circuit']) AS dimension, unnest(['all', compound, circuit]) AS label,
        lap_time_seconds AS t, lap_time_seconds - rolling_mean_3 AS miss
    FROM ${temporal_split} WHERE split = 'test')
WHERE label IS NOT NULL
GROUP BY dimension, label
