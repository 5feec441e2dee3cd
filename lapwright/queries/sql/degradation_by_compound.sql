SELECT compound, tire_age, count(*) AS laps, avg(lap_time_seconds) AS mean_lap_time
FROM ${valid_laps}
WHERE compound IS NOT NULL AND tire_age IS NOT NULL
GROUP BY ALL
