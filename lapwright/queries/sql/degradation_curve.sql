SELECT tire_age, count(lap_time_seconds) AS timed_laps, avg(lap_time_seconds) AS mean_lap_time,
    count(*) FILTER (valid_lap) AS valid_laps, avg(lap_time_seconds) FILTER (valid_lap) AS mean_valid_lap_time
FROM ${clean_stored_laps}
WHERE tire_age IS NOT NULL
GROUP BY tire_age
