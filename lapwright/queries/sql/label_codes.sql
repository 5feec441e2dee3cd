SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code, count(*) AS laps
FROM (SELECT dimension AS column_name, coalesce(label, 'nan') AS label FROM ${label_values} WHERE valid_lap)
GROUP BY column_name, label
