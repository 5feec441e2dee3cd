WITH laps AS (
    SELECT circuit, compound, tire_age, lap_time_seconds - pace AS excess
    FROM ${dry_laps}
    WHERE is_racing AND race_year < 2025 AND circuit IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD')
        AND tire_age BETWEEN 0 AND 80 AND lap_time_seconds - pace <= 0.07 * pace + 1e-9),
lines AS (
    SELECT circuit, compound, regr_intercept(excess, tire_age) AS pace_offset,
        regr_slope(excess, tire_age) AS wear_per_lap
    FROM laps GROUP BY circuit, compound HAVING count(*) >= 3 AND min(tire_age) < max(tire_age))
SELECT circuit, compound, count(*) AS laps, pace_offset, wear_per_lap,
    sqrt(avg(pow(excess - pace_offset - wear_per_lap * tire_age, 2))) AS rmse
FROM laps LEFT JOIN lines USING (circuit, compound)
GROUP BY circuit, compound, pace_offset, wear_per_lap
