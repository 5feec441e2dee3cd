SELECT * FROM (
    SELECT if(race_year < 2025, 'train', 'test') AS split,
        * EXCLUDE (race_name, valid_lap, exclusion_reason, lap_delta, degradation_slope, degradation_rate,
            pit_in_ms, pit_out_ms)
    FROM ${valid_lap_features}
    WHERE race_year <= 2025)
WHERE COLUMNS(* EXCLUDE (circuit, driver, team, compound, rainfall, direction, high_speed_circuit, surface_abrasion,
    race_half, temp_category)) IS NOT NULL
