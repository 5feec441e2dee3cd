SELECT dimension, label, count(*) AS laps,
    row_number() OVER (PARTITION BY dimension ORDER BY laps DESC, label) AS laps_rank,
    count(*) OVER (PARTITION BY dimension) AS distinct_labels
FROM ${label_values}
WHERE label IS NOT NULL
GROUP BY dimension, label
