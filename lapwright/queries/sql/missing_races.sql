SELECT session_id, race_id, race_year, round_number, event_name
FROM ${calendar_sessions}
WHERE messages = 0 AND stored_rows = 0 AND NOT follows_laps
