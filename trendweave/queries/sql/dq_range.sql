-- uses: measured_values
SELECT table_name, 'statistical_' || column_name AS check_name,
    if(bool_or(amount < low OR amount > high), 'WARNING', 'PASS') AS status,
    count(*) FILTER (amount < low OR amount > high)::DOUBLE AS metric_value, 0::DOUBLE AS threshold,
    min(amount) AS min_actual, max(amount) AS max_actual
FROM (VALUES
    ('reddit_posts', 'score', 0, NULL),
    ('reddit_posts', 'num_comments', 0, NULL),
    ('github_repos', 'stars', 0, NULL),
    ('crypto_data', 'price_change_24h', -1000, 1000),
    ('crypto_data', 'market_cap_rank', NULL, 200)
) AS bounds (table_name, column_name, low, high)
LEFT JOIN measured_values USING (table_name, column_name) GROUP BY ALL
