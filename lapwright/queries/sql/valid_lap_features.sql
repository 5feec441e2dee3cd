WITH counted AS MATERIALIZED (SELECT * FROM ${enrich_master_laps} WHERE valid_lap),
learning AS (SELECT * FROM counted)
SELECT * FROM ${lap_features}
