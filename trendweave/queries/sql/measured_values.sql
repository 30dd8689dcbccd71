-- Every value of the main numeric columns.
SELECT 'reddit_posts' AS table_name, 'score' AS column_name, score::DOUBLE AS amount FROM reddit_posts
UNION ALL SELECT 'reddit_posts', 'num_comments', num_comments FROM reddit_posts
UNION ALL SELECT 'github_repos', 'stars', stars FROM github_repos
UNION ALL SELECT 'crypto_data', 'current_price', current_price FROM crypto_data
UNION ALL SELECT 'crypto_data', 'price_change_24h', price_change_24h FROM crypto_data
UNION ALL SELECT 'crypto_data', 'market_cap_rank', market_cap_rank FROM crypto_data
