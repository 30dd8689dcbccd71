-- uses: snapshot_suite_results, dq_suite_daily
SELECT * FROM data_quality_metrics
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM data_quality_metrics)
        + row_number() OVER (ORDER BY stage, table_name, check_name),
    table_name, check_name, metric_value, threshold, status, TIMESTAMPTZ '2024-01-30 23:59:59+00'
FROM (
    SELECT 1 AS stage, * FROM snapshot_suite_results
    UNION ALL SELECT 2, 'correlation_analysis', * FROM dq_suite_daily
)
