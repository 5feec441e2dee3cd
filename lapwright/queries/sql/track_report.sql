SELECT circuit, count(*) AS laps, avg(lap_time_seconds) AS mean_lap_time, avg(track_temp) AS mean_track_temp,
    avg(air_temp) AS mean_air_temp, avg(tire_age) AS mean_tire_age, avg(track_position) AS mean_position
FROM ${valid_laps}
WHERE circuit IS NOT NULL
GROUP BY circuit
