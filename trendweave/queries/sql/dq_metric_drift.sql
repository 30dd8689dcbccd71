WITH days AS (
    SELECT table_name, metric_name, timezone('UTC', check_timestamp)::DATE AS check_date, avg(metric_value) AS level
    FROM data_quality_metrics WHERE metric_value IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT table_name, metric_name, this.check_date, this.level AS metric_value, avg(past.level) AS usual_value,
        stddev_samp(past.level) AS usual_deviation, count(*) AS days_compared
    FROM days AS this JOIN days AS past USING (table_name, metric_name)
    WHERE this.check_date - past.check_date BETWEEN 1 AND 14 GROUP BY ALL
)
SELECT * FROM compared
WHERE days_compared >= 5 AND abs(metric_value - usual_value) > 3 * usual_deviation + 1e-9 * (1 + abs(usual_value))
