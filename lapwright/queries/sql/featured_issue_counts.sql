WITH checked AS MATERIALIZED (SELECT *, 'featured_dataset' AS scope, valid_lap AS timed FROM ${build_featured_laps})
SELECT * RENAME (scope AS dataset) FROM ${failed_checks}
