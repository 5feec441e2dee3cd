WITH crossings AS (
    SELECT session_id, driver, lap_number, min(session_time_ms) AS session_time_ms
    FROM session_laps
    WHERE driver IS NOT NULL AND session_time_ms IS NOT NULL AND isfinite(lap_number) AND lap_number >= 1
    GROUP BY ALL),
gaps AS (
    SELECT *, row_number() OVER field AS running_order,
        session_time_ms - first(session_time_ms) OVER field AS gap_to_leader_ms,
        session_time_ms - lag(session_time_ms) OVER field AS gap_ahead_ms,
        lead(session_time_ms) OVER field - session_time_ms AS gap_behind_ms
    FROM crossings WINDOW field AS (PARTITION BY session_id, lap_number ORDER BY session_time_ms, driver))
SELECT gaps.*, earlier.running_order - gaps.running_order AS places_gained,
    gaps.gap_ahead_ms - earlier.gap_ahead_ms AS gap_trend_ms
FROM gaps LEFT JOIN gaps earlier
    ON earlier.session_id = gaps.session_id AND earlier.driver = gaps.driver
    AND earlier.lap_number = gaps.lap_number - 1 AND earlier.lap_number < gaps.lap_number
