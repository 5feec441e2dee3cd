SELECT * EXCLUDE (stored_rows), (stored_rows + sum(rows_added) OVER (PARTITION BY race_id))::BIGINT AS rows_in_store
FROM (
    SELECT session_id, race_id, stored_rows,
        CASE
            WHEN stored_rows > 0 OR follows_laps THEN 'stored'
            WHEN messages > 0 THEN 'extracted'
            ELSE 'failed'
        END AS status,
        if(status = 'extracted', messages, 0) AS rows_added
    FROM ${calendar_sessions})
