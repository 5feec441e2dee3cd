SELECT count(*) AS row_count, 19::BIGINT AS column_count, count(DISTINCT race_id) AS races,
    count(DISTINCT race_year) AS seasons, min(race_year) AS first_season, max(race_year) AS last_season,
    coalesce(array_to_string(list_sort(list(DISTINCT race_year)), ','), '') AS season_list
FROM ${clean_stored_laps}
