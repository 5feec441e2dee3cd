WITH points AS (
    SELECT unnest(['all', 'compound', 'race_year']) AS dimension,
        unnest(['all', compound, race_year::VARCHAR]) AS label, lap_time_seconds AS v
    FROM ${clean_stored_laps})
SELECT * FROM ${box_plots}
