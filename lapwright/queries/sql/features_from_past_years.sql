WITH counted AS MATERIALIZED (SELECT * FROM ${enrich_master_laps} WHERE valid_lap),
learning AS (SELECT * FROM counted WHERE race_year < 2025)
SELECT * EXCLUDE (degradation_slope) FROM ${lap_features}
UNION ALL BY NAME
SELECT * FROM ${enrich_master_laps} WHERE valid_lap IS NOT TRUE
