WITH driven AS (
    SELECT *, pit_in_ms IS NOT NULL AND lap_number < race_laps AS is_stop,
        lead(compound) OVER (PARTITION BY race_id, driver ORDER BY lap_number) AS fitted
    FROM ${dry_laps}
    JOIN (SELECT race_id, max(lap_number) AS race_laps FROM ${valid_laps} GROUP BY race_id) USING (race_id)
    WHERE lap_number BETWEEN 1 AND race_laps),
completed AS (
    SELECT race_id, driver, sum(lap_time_seconds) AS actual_time, count(*) FILTER (is_stop) AS actual_stops,
        if(actual_stops = 1, min(lap_number) FILTER (is_stop), NULL) AS actual_pit_lap,
        if(actual_stops = 1, min(fitted) FILTER (is_stop), NULL) AS actual_compound
    FROM driven GROUP BY race_id, driver, race_laps HAVING count(*) = race_laps),
modelled AS (
    SELECT race_id, driver, pit_lap AS actual_pit_lap, next_compound AS actual_compound, race_time AS modelled_time
    FROM ${one_stop_candidates}),
compared AS (
    SELECT race_id, driver, pit_lap, next_compound, race_time, actual_time IS NOT NULL AS complete, actual_time,
        actual_stops, actual_pit_lap, actual_compound, modelled_time, actual_time - modelled_time AS model_error,
        modelled_time - race_time AS predicted_gain
    FROM ${one_stop_strategy}
    LEFT JOIN completed USING (race_id, driver)
    LEFT JOIN modelled USING (race_id, driver, actual_pit_lap, actual_compound))
SELECT *,
    if(complete, row_number() OVER (race ORDER BY round(actual_time, 6), driver), NULL) AS actual_rank,
    if(complete, row_number() OVER (race ORDER BY round(race_time, 6), driver), NULL) AS predicted_rank
FROM compared WINDOW race AS (PARTITION BY race_id, complete)
