WITH counts AS MATERIALIZED (
    SELECT circuit, compound, count(*) AS n FROM ${valid_laps}
    WHERE circuit IS NOT NULL AND compound IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT circuit, unnest((SELECT list(DISTINCT compound) FROM counts)) AS compound
    FROM (SELECT DISTINCT circuit FROM counts))
SELECT circuit, compound, coalesce(n, 0) AS laps FROM grid LEFT JOIN counts USING (circuit, compound)
