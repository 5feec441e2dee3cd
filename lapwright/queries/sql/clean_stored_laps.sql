SELECT DISTINCT *,
    coalesce(lap_time_seconds BETWEEN 45 AND 250, false) AS valid_lap,
    CASE
        WHEN lap_time_seconds IS NULL THEN 'Missing Lap Time'
        WHEN lap_time_seconds < 45 THEN 'Unrealistically Short Lap'
        WHEN lap_time_seconds > 250 THEN 'Red Flag / Extremely Long Lap'
        ELSE ''
    END AS exclusion_reason
FROM ${laps_without_nan}
