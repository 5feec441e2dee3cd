SELECT * EXCLUDE (degradation_slope) FROM ${valid_lap_features}
UNION ALL BY NAME
SELECT * FROM ${enrich_master_laps} WHERE valid_lap IS NOT TRUE
