-- The failed checks for each "scope" of the laps in "checked". Lap times count where "timed" is true.
WITH counts AS (
    SELECT scope,
        count(*) - count(DISTINCT checked) AS duplicate_rows,
        count(*) - count(DISTINCT (race_id, driver, lap_number)) AS duplicate_driver_lap,
        count(*) FILTER (timed AND lap_time_seconds IS NULL) AS laptime_missing,
        count(*) FILTER (timed AND lap_time_seconds NOT BETWEEN 45 AND 250) AS laptime_range,
        count(*) FILTER (tire_age < 0) AS tireage_negative,
        count(*) FILTER (tire_age > 80) AS tireage_implausible,
        count(*) FILTER (air_temp NOT BETWEEN -10 AND 55) AS airtemp_range,
        count(*) FILTER (track_temp NOT BETWEEN -10 AND 75) AS tracktemp_range,
        count(*) FILTER (track_position NOT BETWEEN 1 AND 24) AS position_range,
        count(*) FILTER (lap_number <= 0) AS lapnumber_invalid,
        count(*) FILTER (stint <= 0) AS stint_invalid,
        count(DISTINCT compound) FILTER (
            compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN', 'TEST_UNKNOWN'))
            AS compound_valid
    FROM checked GROUP BY scope)
SELECT scope, check_name, '' AS driver, if(check_name = 'laptime_missing', 'WARNING', 'ERROR') AS severity, issue_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (scope)) INTO NAME check_name VALUE issue_count)
WHERE issue_count > 0
UNION ALL
SELECT scope, 'consecutive_laps', driver, 'WARNING',
    max(lap_number) - min(lap_number) + 1 - count(DISTINCT lap_number) AS absent_laps
FROM checked WHERE driver IS NOT NULL GROUP BY scope, driver HAVING absent_laps > 0
