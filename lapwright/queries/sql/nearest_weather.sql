SELECT session_id, session_time_ms, driver, lap_number, sample_id, gap_ms, air_temp, track_temp, rainfall
FROM ${messages_with_weather}
