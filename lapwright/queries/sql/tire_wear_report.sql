SELECT dimension, label, count(*) AS laps, avg(tire_age) AS mean_tire_age,
    row_number() OVER (PARTITION BY dimension ORDER BY round(mean_tire_age, 9), label) AS age_rank
FROM ${label_values}
WHERE valid_lap AND label IS NOT NULL AND dimension != 'driver'
GROUP BY dimension, label
