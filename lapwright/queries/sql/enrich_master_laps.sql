SELECT laps.*, if(isnan(length_km), NULL, length_km) AS length_km, corners, drs_zones, direction, high_speed_circuit,
    surface_abrasion
FROM ${clean_stored_laps} laps
LEFT JOIN (SELECT * FROM circuits QUALIFY row_number() OVER (PARTITION BY circuit ORDER BY line_no) = 1) listed
    ON laps.circuit IS NOT DISTINCT FROM listed.circuit
