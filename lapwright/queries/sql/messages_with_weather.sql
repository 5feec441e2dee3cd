SELECT laps.* EXCLUDE (message_no), sample_id, samples.session_time_ms - laps.session_time_ms AS gap_ms,
    if(isnan(air_temp), NULL, air_temp) AS air_temp, if(isnan(track_temp), NULL, track_temp) AS track_temp, rainfall
FROM (SELECT *, row_number() OVER () AS message_no FROM ${messages_without_nan}) laps
LEFT JOIN (SELECT * FROM weather_samples WHERE session_time_ms IS NOT NULL) samples
    ON samples.session_id = if(laps.session_time_ms IS NULL, NULL, laps.session_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY message_no ORDER BY abs(gap_ms), gap_ms, if(gap_ms <= 0, -sample_id, sample_id))
