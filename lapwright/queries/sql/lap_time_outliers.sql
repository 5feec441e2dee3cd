SELECT race_id, driver, lap_number, compound, lap_time_seconds, if(lap_time_seconds < q1, 'low', 'high') AS side,
    if(side = 'low', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM ${clean_stored_laps} JOIN ${lap_time_box_stats} ON dimension = 'compound' AND label = compound
WHERE if(side = 'low', fence - lap_time_seconds, lap_time_seconds - fence) > 1e-9
