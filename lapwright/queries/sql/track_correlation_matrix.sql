SELECT * FROM ${encoded_correlation_matrix}
WHERE list_has_all(['lap_time_seconds', 'track_temp', 'air_temp', 'tire_age', 'track_position'], [column_a, column_b])
