SELECT lap_time_seconds, tire_age, valid_lap,
    unnest(['compound', 'driver', 'team', 'circuit']) AS dimension,
    unnest([compound, driver, team, circuit]) AS label
FROM ${clean_stored_laps}
