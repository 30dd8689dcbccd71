SELECT table_name, count(*) AS total_checks, avg(metric_value) AS avg_metric_value,
    count(*) FILTER (status = 'FAIL') AS failed_checks,
    sum(failed_checks) OVER ()::BIGINT AS total_failures, total_failures > 5 AS alert
FROM data_quality_metrics
WHERE check_timestamp BETWEEN TIMESTAMPTZ '2024-01-29 23:59:59+00' AND TIMESTAMPTZ '2024-01-30 23:59:59+00'
GROUP BY table_name
