SELECT race_id, driver, lap_number, stint, tire_age, lap_time_seconds, degradation_slope, degradation_rate
FROM ${valid_lap_features}
