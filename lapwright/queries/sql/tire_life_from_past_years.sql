SELECT race_id, driver, lap_number, compound, tire_age, avg_compound_life, tire_life_percentage, is_long_stint
FROM ${features_from_past_years}
WHERE valid_lap AND race_year = 2025
