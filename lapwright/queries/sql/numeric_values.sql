SELECT lap_time_seconds, valid_lap,
    unnest(['race_year', 'lap_number', 'track_position', 'lap_time_seconds', 'tire_age', 'stint', 'air_temp',
        'track_temp']) AS column_name,
    unnest([race_year, lap_number, track_position, lap_time_seconds, tire_age, stint, air_temp, track_temp]) AS v
FROM ${clean_stored_laps}
