SELECT DISTINCT * EXCLUDE (received_at),
    coalesce(lap_time_ms BETWEEN 45000 AND 250000, false) AS valid_lap,
    CASE
        WHEN lap_time_ms IS NULL THEN 'Missing Lap Time'
        WHEN lap_time_ms < 45000 THEN 'Unrealistically Short Lap'
        WHEN lap_time_ms > 250000 THEN 'Red Flag / Extremely Long Lap'
        ELSE ''
    END AS exclusion_reason
FROM ${messages_without_nan}
