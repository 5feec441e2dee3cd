WITH laps AS (
    SELECT *, count(compound) OVER (PARTITION BY race_id, driver, stint, compound) AS uses
    FROM ${valid_laps} WHERE driver IS NOT NULL AND stint IS NOT NULL),
stints AS (
    SELECT race_id, driver, stint, first(compound ORDER BY uses DESC, compound) AS compound, count(*) AS laps,
        min(lap_number) AS first_lap, max(lap_number) AS last_lap, max(tire_age) AS stint_length,
        avg(lap_time_seconds) AS mean_lap_time,
        if(count(tire_age) >= 3 AND min(tire_age) < max(tire_age), regr_slope(lap_time_seconds, tire_age), NULL)
            AS wear_slope
    FROM laps GROUP BY race_id, driver, stint)
SELECT summary.*, coalesce(stint_length > avg_compound_life, false) AS is_long_stint
FROM stints summary LEFT JOIN ${compound_life} USING (compound)
