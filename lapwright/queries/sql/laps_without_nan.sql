SELECT * REPLACE (
    if(isnan(lap_time_seconds), NULL, lap_time_seconds) AS lap_time_seconds,
    if(isnan(tire_age), NULL, tire_age) AS tire_age,
    if(isnan(air_temp), NULL, air_temp) AS air_temp,
    if(isnan(track_temp), NULL, track_temp) AS track_temp)
FROM raw_laps
