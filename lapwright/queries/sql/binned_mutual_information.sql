WITH cells AS (
    UNPIVOT (SELECT row_number() OVER () AS lap, COLUMNS(*)::DOUBLE FROM ${encoded_laps} WHERE COLUMNS(*) IS NOT NULL)
    ON COLUMNS(* EXCLUDE (lap)) INTO NAME feature VALUE v),
ranged AS (SELECT *, min(v) OVER (PARTITION BY feature) AS low, max(v) OVER (PARTITION BY feature) AS high FROM cells),
binned AS MATERIALIZED (
    SELECT lap, feature,
        CASE
            WHEN feature IN ('compound', 'driver', 'team', 'circuit') OR low = high THEN v
            ELSE least(floor((v - low + 1e-9) / ((high - low) / 50)), 49)
        END AS bin
    FROM ranged),
counts AS (
    SELECT a.feature, a.bin AS x, b.bin AS y, count(*) AS n FROM binned a JOIN binned b USING (lap)
    WHERE a.feature != 'lap_time_seconds' AND b.feature = 'lap_time_seconds' GROUP BY ALL),
shares AS (
    SELECT feature, sum(n) OVER (PARTITION BY feature) AS total, n / total AS p,
        sum(n) OVER (PARTITION BY feature, x) / total AS px, sum(n) OVER (PARTITION BY feature, y) / total AS py
    FROM counts)
SELECT feature, max(total)::BIGINT AS samples, sum(p * ln(p / (px * py))) AS mi_nats FROM shares GROUP BY feature
