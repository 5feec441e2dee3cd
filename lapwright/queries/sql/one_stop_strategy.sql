WITH quickest AS (
    FROM ${one_stop_candidates}
    QUALIFY row_number() OVER (PARTITION BY race_id, driver ORDER BY round(race_time, 6), pit_lap, next_compound) = 1)
SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY round(race_time, 6), driver) AS predicted_position
FROM quickest
