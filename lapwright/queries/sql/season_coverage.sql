SELECT race_year, season_no, coalesce(scheduled, 0) AS scheduled_races, coalesce(races, 0) AS stored_races,
    coalesce(lap_rows, 0) AS laps
FROM (
    SELECT race_year, row_number() OVER (ORDER BY race_year) AS season_no, count(DISTINCT race_id) AS races,
        count(*) AS lap_rows
    FROM ${clean_stored_laps} WHERE race_year IS NOT NULL GROUP BY race_year)
FULL JOIN (SELECT race_year, count(*) AS scheduled FROM race_calendar GROUP BY race_year) USING (race_year)
