SELECT 1::BIGINT AS files_checked, (count(*) = 0)::BIGINT AS files_without_issue,
    count(*) FILTER (severity = 'ERROR') AS errors, count(*) FILTER (severity = 'WARNING') AS warnings,
    if(count(*) = 0, 'VALID', 'ISSUES FOUND') AS status
FROM ${featured_issue_counts}
