-- uses: snapshot_suite_results, dq_suite_daily
WITH results AS (
    SELECT * FROM snapshot_suite_results
    UNION ALL
    SELECT 'correlation_analysis', * FROM dq_suite_daily
    WHERE 'FAIL' NOT IN (SELECT status FROM snapshot_suite_results)
)
SELECT table_name,
    CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN count(status) = 0 THEN 'SKIPPED' ELSE 'PASS' END AS verdict,
    count(status) AS total_checks, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARNING') AS warnings, count(*) FILTER (status = 'FAIL') AS failed,
    coalesce(list(check_name ORDER BY check_name) FILTER (status = 'FAIL'), []) AS failed_checks,
    (SELECT count(*) FROM data_quality_metrics) + (SELECT count(*) FROM results) AS log_rows
FROM unnest(['reddit_posts', 'github_repos', 'crypto_data', 'correlation_analysis']) AS tables (table_name)
LEFT JOIN results USING (table_name) GROUP BY table_name
