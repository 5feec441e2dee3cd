SELECT race_id, driver, lap_number, air_temp, track_temp, temp_difference, is_hot_track, is_hot_air, temp_category
FROM ${valid_lap_features}
