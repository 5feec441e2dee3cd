SELECT race_id, driver, lag(lap_number) OVER (PARTITION BY race_id, driver ORDER BY lap_number) + 1 AS gap_start,
    lap_number - 1 AS gap_end, gap_end - gap_start + 1 AS missing_laps
FROM raw_laps
WHERE driver IS NOT NULL
QUALIFY missing_laps > 0
