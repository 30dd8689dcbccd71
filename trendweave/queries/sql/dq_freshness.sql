WITH times AS (
    SELECT 'reddit_posts' AS table_name, extracted_at FROM reddit_posts
    UNION ALL BY NAME SELECT 'github_repos' AS table_name, extracted_at, created_at, updated_at FROM github_repos
    UNION ALL BY NAME SELECT 'crypto_data' AS table_name, extracted_at, last_updated FROM crypto_data
    UNION ALL BY NAME SELECT 'coin_quotes' AS table_name, last_updated FROM crypto_data
    UNION ALL BY NAME
    SELECT 'github_repos_previous' AS table_name, extracted_at, created_at, updated_at FROM github_repos_previous
), ages AS (
    SELECT table_name, column_name,
        (epoch_us(TIMESTAMPTZ '2024-01-30 23:59:59+00') - epoch_us(max(moment))) / 3.6e9 AS hours
    FROM (UNPIVOT times ON extracted_at, created_at, updated_at, last_updated INTO NAME column_name VALUE moment)
    GROUP BY ALL
)
SELECT table_name, 'data_freshness_' || column_name AS check_name, if(hours <= 25, 'PASS', 'WARNING') AS status,
    hours AS metric_value, 25::DOUBLE AS threshold
FROM ages
QUALIFY row_number() OVER (
    PARTITION BY table_name
    ORDER BY list_position(['extracted_at', 'created_at', 'updated_at', 'last_updated'], column_name)
) = 1
