SELECT race_id, driver, lap_number, count(*) AS row_count, count(DISTINCT lap) AS versions,
    row_count - versions AS exact_copies
FROM ${laps_without_nan} lap
GROUP BY race_id, driver, lap_number
HAVING row_count > 1
