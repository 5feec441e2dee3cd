SELECT rank() OVER (ORDER BY race_id, driver, lap_number) AS sort_rank, race_id, driver, lap_number, lap_time_seconds
FROM ${clean_stored_laps}
