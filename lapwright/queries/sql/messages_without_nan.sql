SELECT * REPLACE (
    if(isnan(lap_number), NULL, lap_number) AS lap_number,
    if(isnan(track_position), NULL, track_position) AS track_position,
    if(isnan(tyre_life), NULL, tyre_life) AS tyre_life,
    if(isnan(stint), NULL, stint) AS stint)
FROM session_laps
