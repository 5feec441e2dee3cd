SELECT circuit, count(lap_time_seconds) AS timed_laps, avg(lap_time_seconds) AS mean_lap_time,
    row_number() OVER (ORDER BY round(mean_lap_time, 9), circuit) AS pace_rank
FROM ${clean_stored_laps}
WHERE circuit IS NOT NULL
GROUP BY circuit
