WITH field AS (
    SELECT session_id, driver, lap_number, running_order, session_time_ms::HUGEINT AS clock,
        if(pit_loss < 0, 0, floor(pit_loss * 1000 + 0.5001))::BIGINT AS pit_loss_ms
    FROM ${race_gap_features}
    LEFT JOIN race_calendar USING (session_id) LEFT JOIN ${pit_stop_loss} ON circuit = venue),
met AS (
    SELECT own.* EXCLUDE (clock), rival.driver AS name, rival.running_order AS place,
        own.clock + own.pit_loss_ms - rival.clock AS lead
    FROM field own LEFT JOIN field rival
        ON rival.session_id = own.session_id AND rival.lap_number = own.lap_number AND rival.driver != own.driver)
SELECT session_id, driver, lap_number, running_order, pit_loss_ms,
    if(pit_loss_ms IS NULL, NULL, 1 + count(*) FILTER (lead >= 0)) AS rejoin_position,
    arg_max(name, place) FILTER (lead >= 0) AS driver_ahead,
    try_cast(min(lead) FILTER (lead >= 0) AS BIGINT) AS rejoin_gap_ahead_ms,
    arg_min(name, place) FILTER (lead < 0) AS driver_behind,
    try_cast(min(-lead) FILTER (lead < 0) AS BIGINT) AS rejoin_gap_behind_ms
FROM met GROUP BY session_id, driver, lap_number, running_order, pit_loss_ms
