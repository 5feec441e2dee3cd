SELECT race_id, driver, lap_number, lap_time_seconds, prev_lap_time, prev_lap_time_2, rolling_mean_3, rolling_mean_5,
    rolling_std_5, lap_delta, pace_trend
FROM ${valid_lap_features}
