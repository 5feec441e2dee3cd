WITH laps AS MATERIALIZED ${clean_stored_laps},
points (population, x_column, y_column, x, y) AS (
    SELECT 'all', 'tire_age', 'lap_time_seconds', tire_age, lap_time_seconds FROM laps
    UNION ALL SELECT 'all', 'track_temp', 'lap_time_seconds', track_temp, lap_time_seconds FROM laps
    UNION ALL SELECT 'valid', 'track_temp', 'tire_age', track_temp, tire_age FROM laps WHERE valid_lap
    UNION ALL SELECT 'valid', 'air_temp', 'lap_time_seconds', air_temp, lap_time_seconds FROM laps WHERE valid_lap
    UNION ALL SELECT 'valid', 'track_temp', 'lap_time_seconds', track_temp, lap_time_seconds FROM laps WHERE valid_lap),
scaled AS (
    SELECT *, max(x) OVER plot - min(x) OVER plot AS x_range, max(y) OVER plot - min(y) OVER plot AS y_range,
        min(x) OVER plot - if(x_range = 0, 0.5, 0) AS x_min, if(x_range = 0, 1, x_range) / 50 AS x_width,
        min(y) OVER plot - if(y_range = 0, 0.5, 0) AS y_min, if(y_range = 0, 1, y_range) / 50 AS y_width
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW plot AS (PARTITION BY population, x_column, y_column)),
cells AS (
    SELECT population, x_column, y_column,
        least(floor((x - x_min + 1e-9) / x_width), 49)::BIGINT AS x_bin,
        least(floor((y - y_min + 1e-9) / y_width), 49)::BIGINT AS y_bin,
        x_min + x_bin * x_width AS x_low, y_min + y_bin * y_width AS y_low
    FROM scaled)
SELECT *, count(*) AS laps FROM cells GROUP BY ALL
