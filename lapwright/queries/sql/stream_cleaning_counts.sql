SELECT session_id, time_bucket(INTERVAL 10 MINUTE, received_at AT TIME ZONE 'UTC') AS period_start,
    count(*) AS rows_read,
    count(*) FILTER (lap_time_ms IS NULL) AS missing_laptime,
    count(*) FILTER (lap_time_ms < 45000) AS short_laps,
    count(*) FILTER (lap_time_ms > 250000) AS long_laps,
    count(*) FILTER (lap_time_ms BETWEEN 45000 AND 250000) AS valid_laps,
    avg(lap_time_ms) FILTER (lap_time_ms BETWEEN 45000 AND 250000) / 1000 AS mean_lap_time
FROM session_laps
GROUP BY ALL
