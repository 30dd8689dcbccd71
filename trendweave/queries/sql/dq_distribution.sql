-- uses: measured_values
SELECT table_name, 'distribution_' || name AS check_name,
    if(stddev_samp(amount) / avg(amount) <= max_cv, 'PASS', 'WARNING') AS status,
    stddev_samp(amount) / avg(amount) AS metric_value, max_cv::DOUBLE AS threshold
FROM (VALUES
    ('score_distribution', 'score', 5),
    ('comments_distribution', 'num_comments', 2),
    ('stars_distribution', 'stars', 8),
    ('price_distribution', 'current_price', 15),
    ('change_distribution', 'price_change_24h', 2)
) AS checks (name, column_name, max_cv)
JOIN measured_values USING (column_name)
GROUP BY table_name, name, max_cv HAVING avg(amount) <> 0 AND stddev_samp(amount) <> 0
