SELECT table_name, check_timestamp AS last_check,
    lead(check_timestamp) OVER (PARTITION BY table_name ORDER BY check_timestamp) AS next_check,
    (epoch_us(coalesce(next_check, TIMESTAMPTZ '2024-01-30 23:59:59+00')) - epoch_us(last_check)) / 3.6e9
        AS silent_hours
FROM (SELECT DISTINCT table_name, check_timestamp FROM data_quality_metrics)
WHERE table_name IS NOT NULL AND check_timestamp <= TIMESTAMPTZ '2024-01-30 23:59:59+00'
QUALIFY silent_hours > 25
