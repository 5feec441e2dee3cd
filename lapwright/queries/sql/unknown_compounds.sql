SELECT race_id, compound, count(*) AS row_count
FROM raw_laps
WHERE compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN', 'TEST_UNKNOWN')
GROUP BY ALL
