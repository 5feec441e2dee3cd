WITH dry AS (FROM ${dry_laps})
SELECT entry.circuit, count(*) AS stops,
    median(entry.lap_time_seconds + exit.lap_time_seconds - 2 * entry.pace) AS pit_loss
FROM dry entry JOIN dry exit
    ON exit.race_id = entry.race_id AND exit.driver = entry.driver AND exit.lap_number = entry.lap_number + 1
WHERE entry.pit_in_ms IS NOT NULL AND exit.pit_out_ms IS NOT NULL
    AND entry.circuit IS NOT NULL AND entry.race_year < 2025 AND entry.pace IS NOT NULL
GROUP BY entry.circuit
