WITH counted AS MATERIALIZED ${enrich_master_laps},
learning AS (SELECT * FROM counted)
SELECT * EXCLUDE (degradation_slope) FROM ${lap_features}
