SELECT race_id, driver, lap_number, total_race_laps, race_progress, remaining_laps, is_final_10_laps, race_half
FROM ${valid_lap_features}
