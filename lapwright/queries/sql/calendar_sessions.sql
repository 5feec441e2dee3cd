SELECT *, coalesce(sum(messages) OVER earlier, 0) > 0 AS follows_laps
FROM (
    SELECT calendar.*, race_id,
        (SELECT count(*) FROM session_laps WHERE session_laps.session_id = calendar.session_id) AS messages,
        (SELECT count(*) FROM raw_laps WHERE raw_laps.race_id = ids.race_id) AS stored_rows
    FROM race_calendar calendar JOIN ${race_ids} ids USING (session_id)
    WHERE race_year BETWEEN 2022 AND 2025)
WINDOW earlier AS (
    PARTITION BY race_id ORDER BY round_number, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
