SELECT * REPLACE (
    nullif(race_id, '') AS race_id,
    nullif(race_name, '') AS race_name,
    nullif(circuit, '') AS circuit,
    nullif(driver, '') AS driver,
    nullif(team, '') AS team,
    nullif(compound, '') AS compound)
FROM ${laps_without_nan}
