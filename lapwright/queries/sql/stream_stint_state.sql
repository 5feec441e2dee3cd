WITH laps AS (
    SELECT DISTINCT session_id, driver, stint, lap_number, lap_time_ms, tyre_life FROM ${messages_without_nan}
    WHERE driver IS NOT NULL AND stint IS NOT NULL AND lap_number IS NOT NULL AND lap_time_ms BETWEEN 45000 AND 250000),
marked AS (
    SELECT *,
        if(row_number() OVER (same ORDER BY lap_number, lap_time_ms, tyre_life) > count(*) OVER same - 5,
            tyre_life, NULL) AS age
    FROM laps WINDOW same AS (PARTITION BY session_id, driver, stint))
SELECT session_id, driver, stint, count(*) AS laps, max(lap_number) AS last_lap, max(tyre_life) AS tire_age,
    coalesce(tire_age >= 20, false) AS is_old_tire,
    if(count(age) >= 3 AND min(age) < max(age), regr_slope(lap_time_ms / 1000, age), NULL) AS degradation_slope
FROM marked
GROUP BY session_id, driver, stint
