SELECT compound, temp_category, surface_abrasion, count(*) AS laps, avg(degradation_slope) AS mean_slope,
    median(degradation_slope) AS median_slope
FROM ${valid_lap_features}
WHERE COLUMNS(['compound', 'temp_category', 'surface_abrasion', 'degradation_slope']) IS NOT NULL
GROUP BY ALL
