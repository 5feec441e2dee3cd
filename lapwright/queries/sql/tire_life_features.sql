SELECT race_id, driver, lap_number, compound, tire_age, avg_compound_life, tire_life_percentage, is_fresh_tire,
    is_old_tire, is_long_stint
FROM ${valid_lap_features}
