WITH plots (population, column_name, bins) AS (
    VALUES ('all', 'stint', 10), ('all', 'tire_age', 30), ('all', 'air_temp', 10), ('all', 'track_temp', 10),
        ('valid', 'tire_age', 40), ('valid', 'lap_time_seconds', 50)),
points AS MATERIALIZED (
    SELECT population, column_name, bins, v, count(*) AS n FROM plots JOIN ${numeric_values} USING (column_name)
    WHERE v IS NOT NULL AND (valid_lap OR population = 'all') GROUP BY ALL),
axes AS (
    SELECT population, column_name, bins, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM points GROUP BY population, column_name, bins),
edges AS (
    SELECT *, low + bin_no * (high - low) / bins AS bin_low, low + (bin_no + 1) * (high - low) / bins AS bin_high
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM axes))
SELECT population, column_name, bin_no, bin_low, bin_high,
    sum(if(v >= bin_low - 1e-9 AND (v < bin_high - 1e-9 OR bin_no = bins - 1), n, 0))::BIGINT AS laps
FROM edges JOIN points USING (population, column_name, bins)
GROUP BY ALL
