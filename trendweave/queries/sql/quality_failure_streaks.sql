WITH entries AS (
    SELECT *, count(*) FILTER (status <> 'FAIL') OVER in_order AS streak, row_number() OVER in_order AS place,
        lead(check_timestamp) OVER in_order AS next_check
    FROM data_quality_metrics
    WHERE table_name IS NOT NULL AND metric_name IS NOT NULL AND check_timestamp IS NOT NULL
        AND status IN ('PASS', 'WARNING', 'FAIL')
    WINDOW in_order AS (PARTITION BY table_name, metric_name ORDER BY check_timestamp, id)
)
SELECT first(id ORDER BY place) AS first_id, table_name, metric_name, min(check_timestamp) AS started_at,
    max(check_timestamp) AS last_failed_at, count(*) AS failures, last(next_check ORDER BY place) AS recovered_at
FROM entries WHERE status = 'FAIL' GROUP BY table_name, metric_name, streak
