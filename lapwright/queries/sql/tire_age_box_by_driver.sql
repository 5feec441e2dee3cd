WITH points AS (SELECT 'driver' AS dimension, driver AS label, tire_age AS v FROM ${valid_laps})
SELECT * EXCLUDE (dimension) RENAME (label AS driver) FROM ${box_plots}
