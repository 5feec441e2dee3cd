WITH offenders AS (
    SELECT *, 'laptime_range' AS check_name, lap_time_seconds AS bad_value
    FROM ${laps_without_nan} WHERE lap_time_seconds NOT BETWEEN 45 AND 250
    UNION ALL
    SELECT *, 'tireage_implausible', tire_age FROM ${laps_without_nan} WHERE tire_age > 80)
SELECT race_id, check_name, row_number() OVER (same ORDER BY driver, lap_number, bad_value) AS example_no,
    driver, lap_number, bad_value, count(*) OVER same AS offenders
FROM offenders
WINDOW same AS (PARTITION BY race_id, check_name)
QUALIFY example_no <= 3
