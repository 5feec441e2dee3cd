WITH field AS (FROM ${race_gap_features}),
stops AS (
    SELECT session_id, driver, list(DISTINCT lap_number) AS laps FROM session_laps
    WHERE pit_in_ms IS NOT NULL AND session_time_ms IS NOT NULL AND isfinite(lap_number) AND lap_number >= 1
    GROUP BY ALL),
pairs AS (
    SELECT own.session_id, own.driver, own.lap_number + 1 AS first_pit_lap, ahead.driver AS rival,
        own.gap_ahead_ms AS gap_before_ms, own_stops.laps AS own_laps, rival_stops.laps AS rival_laps
    FROM field own
    JOIN field ahead ON ahead.session_id = own.session_id AND ahead.lap_number = own.lap_number
        AND ahead.running_order = own.running_order - 1
    JOIN stops own_stops ON own_stops.session_id = own.session_id AND own_stops.driver = own.driver
    JOIN stops rival_stops ON rival_stops.session_id = own.session_id AND rival_stops.driver = ahead.driver),
duels AS (
    SELECT *, list_min([lap FOR lap IN if(first_pit_lap IN own_laps, rival_laps, own_laps) IF lap > first_pit_lap])
        AS second_pit_lap
    FROM pairs WHERE (first_pit_lap IN own_laps) != (first_pit_lap IN rival_laps))
SELECT duels.session_id, duels.driver, first_pit_lap, rival, second_pit_lap,
    if(first_pit_lap IN own_laps, 'undercut', 'overcut') AS tactic, gap_before_ms,
    own.session_time_ms - other.session_time_ms AS gap_after_ms, gap_after_ms < 0 AS succeeded
FROM duels
LEFT JOIN field own
    ON own.session_id = duels.session_id AND own.driver = duels.driver AND own.lap_number = second_pit_lap + 1
LEFT JOIN field other
    ON other.session_id = duels.session_id AND other.driver = rival AND other.lap_number = second_pit_lap + 1
WHERE len([lap FOR lap IN own_laps || rival_laps IF lap BETWEEN first_pit_lap AND second_pit_lap + 1]) = 2
