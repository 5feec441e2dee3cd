WITH lines AS (FROM ${tire_wear_model} WHERE wear_per_lap IS NOT NULL),
starts AS (
    SELECT race_id, driver, circuit, compound, tire_age, pace, pit_loss, race_laps
    FROM ${dry_laps} JOIN ${pit_stop_loss} USING (circuit)
    JOIN (SELECT race_id, max(lap_number) AS race_laps FROM ${valid_laps} GROUP BY race_id) USING (race_id)
    WHERE race_year = 2025 AND lap_number = 1 AND tire_age BETWEEN 0 AND 80 AND pace IS NOT NULL)
SELECT race_id, driver, starts.circuit, starts.compound AS start_compound, pit_lap,
    fresh.compound AS next_compound, pit_loss,
    pit_loss + sum(pace + if(lap <= pit_lap,
        worn.pace_offset + worn.wear_per_lap * (tire_age + lap - 1),
        fresh.pace_offset + fresh.wear_per_lap * (lap - pit_lap))) AS race_time
FROM starts
JOIN lines worn ON worn.circuit = starts.circuit AND worn.compound = starts.compound
JOIN lines fresh ON fresh.circuit = starts.circuit AND fresh.compound != starts.compound
JOIN range(1, 200) stops(pit_lap) ON pit_lap < race_laps
JOIN range(1, 200) driven(lap) ON lap <= race_laps
WHERE tire_age + pit_lap - 1 <= 80 AND race_laps - pit_lap <= 80
GROUP BY race_id, driver, starts.circuit, starts.compound, pit_lap, fresh.compound, pit_loss
