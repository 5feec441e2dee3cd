WITH known AS (
    SELECT list_sort(list(DISTINCT category) FILTER (category IS NOT NULL)) AS slots
    FROM (
        SELECT unnest(['0' || circuit, '1' || driver, '2' || team, '3' || compound, '4' || rainfall, '5' || direction,
            '6' || high_speed_circuit, '7' || surface_abrasion, '8' || race_half, '9' || temp_category]) AS category
        FROM ${valid_lap_features} WHERE race_year < 2025))
SELECT split, race_id, driver, lap_number, lap_time_seconds, coalesce(len(slots), 0) AS slot_count,
    [list_position(slots, category)::BIGINT - 1
        FOR category IN ['0' || circuit, '1' || driver, '2' || team, '3' || compound, '4' || rainfall, '5' || direction,
            '6' || high_speed_circuit, '7' || surface_abrasion, '8' || race_half, '9' || temp_category]
        IF list_contains(slots, category)] AS hot_slots
FROM (SELECT *, (SELECT slots FROM known) AS slots FROM ${temporal_split})
