SELECT 'github_repos' AS table_name, id::VARCHAR AS id, run_date, 'stars_non_negative' AS rule
FROM github_repos WHERE stars < 0
UNION ALL
SELECT 'github_repos', id::VARCHAR, run_date, 'no_future_repos'
FROM github_repos WHERE created_at > TIMESTAMPTZ '2024-01-30 23:59:59+00'
UNION ALL
SELECT 'crypto_data', id, run_date, 'prices_positive' FROM crypto_data WHERE current_price <= 0
UNION ALL
SELECT 'crypto_data', id, run_date, 'reasonable_price_changes' FROM crypto_data WHERE abs(price_change_24h) > 1000
