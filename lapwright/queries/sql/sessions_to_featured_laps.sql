WITH raw_laps AS MATERIALIZED ${extract_races}
SELECT * FROM ${build_featured_laps}
