SELECT circuit, count(*) AS affected_rows
FROM ${clean_stored_laps} ANTI JOIN circuits USING (circuit)
WHERE circuit IS NOT NULL
GROUP BY circuit
