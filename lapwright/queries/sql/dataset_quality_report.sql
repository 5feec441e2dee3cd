WITH laps AS MATERIALIZED ${clean_stored_laps},
figures (section, label, amount) AS (
    SELECT 'total', 'rows', count(*) FROM laps
    UNION ALL SELECT 'total', 'races', count(DISTINCT race_id) FROM laps
    UNION ALL SELECT 'total', 'duplicates_removed', (SELECT count(*) FROM raw_laps) - count(*) FROM laps
    UNION ALL SELECT 'valid_lap', 'true', count(*) FILTER (valid_lap) FROM laps
    UNION ALL SELECT 'valid_lap', 'false', count(*) FILTER (NOT valid_lap) FROM laps
    UNION ALL SELECT 'race_year', race_year::VARCHAR, count(*) FROM laps WHERE race_year IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'race_name', race_name, count(*) FROM laps WHERE race_name IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'nulls', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (valid_lap, exclusion_reason))) FROM laps) ON COLUMNS(*)))
SELECT *, if(section = 'total', NULL, amount / (SELECT nullif(count(*), 0) FROM laps)) AS share FROM figures
