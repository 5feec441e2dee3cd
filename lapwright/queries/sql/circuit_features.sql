SELECT race_id, driver, lap_number, circuit, lap_length_factor, corner_density, drs_per_km
FROM ${valid_lap_features}
