SELECT compound, count(length) AS stints, round_even(avg(length) * 100, 0) / 100 AS avg_compound_life
FROM (
    SELECT compound, max(tire_age) AS length FROM ${valid_laps}
    WHERE driver IS NOT NULL AND stint IS NOT NULL AND compound IS NOT NULL
    GROUP BY race_id, driver, stint, compound)
GROUP BY compound
