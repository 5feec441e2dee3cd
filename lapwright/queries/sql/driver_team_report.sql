SELECT dimension, label, count(*) AS laps, avg(lap_time_seconds) AS mean_lap_time,
    stddev_samp(lap_time_seconds) AS std_lap_time, avg(tire_age) AS mean_tire_age,
    row_number() OVER (PARTITION BY dimension ORDER BY round(mean_lap_time, 9), label) AS pace_rank,
    row_number() OVER (PARTITION BY dimension ORDER BY round(std_lap_time, 9), label) AS consistency_rank
FROM ${label_values}
WHERE valid_lap AND label IS NOT NULL AND dimension IN ('driver', 'team')
GROUP BY dimension, label
