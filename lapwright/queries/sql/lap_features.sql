-- The features of the laps in "counted", with compound lives and the mean length from those in "learning".
WITH lives AS (
    SELECT compound, round_even(avg(length) * 100, 0) / 100 AS life
    FROM (
        SELECT compound, max(tire_age) AS length FROM learning
        WHERE race_id IS NOT NULL AND driver IS NOT NULL AND stint IS NOT NULL
        GROUP BY race_id, driver, stint, compound)
    GROUP BY compound),
placed AS MATERIALIZED (
    SELECT *,
        if(race_id IS NOT NULL AND driver IS NOT NULL, lap_time_seconds, NULL) AS t,
        if(t IS NOT NULL AND stint IS NOT NULL, tire_age, NULL) AS age,
        row_number() OVER (
            ORDER BY lap_number, lap_time_seconds, tire_age, race_year, race_name, circuit, team, track_position,
                compound, stint, pit_out_ms, pit_in_ms, air_temp, track_temp, rainfall) AS place
    FROM counted)
SELECT placed.* EXCLUDE (t, age, place),
    if(race_id IS NULL, NULL, max(lap_number) OVER (PARTITION BY race_id)) AS total_race_laps,
    round_even(lap_number / nullif(total_race_laps, 0) * 1e4, 0) / 1e4 AS race_progress,
    total_race_laps - lap_number AS remaining_laps,
    coalesce(remaining_laps <= 10, false) AS is_final_10_laps,
    if(race_progress < 0.5, 'FirstHalf', 'SecondHalf') AS race_half,
    lag(t, 1) OVER run AS prev_lap_time,
    lag(t, 2) OVER run AS prev_lap_time_2,
    avg(t) OVER (run ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(t) OVER (run ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_mean_5,
    stddev_samp(t) OVER (run ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_std_5,
    t - prev_lap_time AS lap_delta,
    rolling_mean_3 - rolling_mean_5 AS pace_trend,
    life AS avg_compound_life,
    round_even(tire_age / nullif(life, 0) * 1e4, 0) / 1e4 AS tire_life_percentage,
    coalesce(tire_age <= 2, false) AS is_fresh_tire,
    coalesce(tire_age >= 20, false) AS is_old_tire,
    coalesce(tire_age > life, false) AS is_long_stint,
    if(count(age) OVER latest >= 3 AND min(age) OVER latest < max(age) OVER latest,
        regr_slope(t, age) OVER latest, NULL) AS degradation_slope,
    round_even(if(abs(degradation_slope - round(degradation_slope * 2) / 2) <= 1e-9,
        round(degradation_slope * 2) / 2, degradation_slope), 0) + 0.0 AS degradation_rate,
    round_even(length_km / (SELECT nullif(avg(length_km), 0) FROM learning) * 1e4, 0) / 1e4 AS lap_length_factor,
    round_even(corners / nullif(length_km, 0) * 1e4, 0) / 1e4 AS corner_density,
    round_even(drs_zones / nullif(length_km, 0) * 1e4, 0) / 1e4 AS drs_per_km,
    track_temp - air_temp AS temp_difference,
    coalesce(track_temp > 40, false) AS is_hot_track,
    coalesce(air_temp > 30, false) AS is_hot_air,
    CASE WHEN track_temp >= 40 THEN 'Hot' WHEN track_temp >= 25 THEN 'Medium' WHEN track_temp < 25 THEN 'Cold' END
        AS temp_category
FROM placed LEFT JOIN lives USING (compound)
WINDOW run AS (PARTITION BY race_id, driver ORDER BY place),
    latest AS (PARTITION BY race_id, driver, stint ORDER BY place ROWS 4 PRECEDING)
