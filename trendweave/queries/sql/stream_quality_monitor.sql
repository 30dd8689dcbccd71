WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(check_timestamp) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM data_quality_metrics WHERE check_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, table_name, count(*) AS total_checks,
    avg(metric_value) AS avg_metric_value, count(*) FILTER (status = 'FAIL') AS failed_checks,
    sum(failed_checks) OVER (PARTITION BY window_start) > 5 AS alert
FROM windowed GROUP BY window_start, table_name
