SELECT lap_time_seconds, race_year, track_position, stint, lap_number, tire_age, air_temp, track_temp,
    dense_rank() OVER (ORDER BY coalesce(laps.compound, 'nan')) - 1 AS compound,
    dense_rank() OVER (ORDER BY coalesce(laps.driver, 'nan')) - 1 AS driver,
    dense_rank() OVER (ORDER BY coalesce(laps.team, 'nan')) - 1 AS team,
    dense_rank() OVER (ORDER BY coalesce(laps.circuit, 'nan')) - 1 AS circuit
FROM ${valid_laps} laps
