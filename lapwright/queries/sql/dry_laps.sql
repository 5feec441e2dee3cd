WITH valid AS (FROM ${valid_laps}),
dry AS (
    SELECT *, lap_number > 1 AND pit_in_ms IS NULL AND pit_out_ms IS NULL AS is_racing
    FROM valid
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND race_id NOT IN (SELECT race_id FROM valid WHERE rainfall)
    QUALIFY count(*) OVER (PARTITION BY race_id, driver, lap_number) = 1)
SELECT *, median(lap_time_seconds) FILTER (is_racing) OVER (PARTITION BY race_id, driver) AS pace FROM dry
