WITH races AS (
    SELECT * FROM race_calendar JOIN ${race_ids} USING (session_id)
    WHERE race_year BETWEEN 2022 AND 2025 AND session_id IN (SELECT session_id FROM session_laps)
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY round_number, session_id) = 1)
SELECT race_id, race_year, nullif(event_name, '') AS race_name, nullif(venue, '') AS circuit,
    nullif(driver, '') AS driver, nullif(team, '') AS team,
    if(lap_number % 1 = 0, try_cast(lap_number AS BIGINT), NULL) AS lap_number,
    if(track_position % 1 = 0, try_cast(track_position AS BIGINT), NULL) AS track_position,
    lap_time_ms / 1000 AS lap_time_seconds, nullif(compound, '') AS compound, tyre_life AS tire_age,
    if(stint % 1 = 0, try_cast(stint AS BIGINT), NULL) AS stint,
    pit_out_ms, pit_in_ms, air_temp, track_temp, rainfall
FROM ${messages_with_weather} JOIN races USING (session_id)
