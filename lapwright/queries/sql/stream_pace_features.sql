WITH laps AS (
    SELECT DISTINCT session_id, driver, lap_number, lap_time_ms, lap_time_ms / 1000 AS t FROM ${messages_without_nan}
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND lap_time_ms BETWEEN 45000 AND 250000)
SELECT * EXCLUDE (t), lag(t, 1) OVER run AS prev_lap_time, lag(t, 2) OVER run AS prev_lap_time_2,
    avg(t) OVER (run ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(t) OVER (run ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_mean_5,
    stddev_samp(t) OVER (run ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_std_5,
    t - prev_lap_time AS lap_delta, rolling_mean_3 - rolling_mean_5 AS pace_trend
FROM laps
WINDOW run AS (PARTITION BY session_id, driver ORDER BY lap_number, lap_time_ms)
