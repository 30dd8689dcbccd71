-- uses: upsert_posts, upsert_repos, upsert_coins
SELECT 'reddit_posts' AS table_name, id, run_date, ai_related, score, sentiment_score FROM upsert_posts
UNION ALL BY NAME
SELECT 'github_repos' AS table_name, id::VARCHAR AS id, run_date, ai_related, stars FROM upsert_repos
UNION ALL BY NAME
SELECT 'crypto_data' AS table_name, id, run_date, ai_related, market_cap, market_cap_rank, price_change_24h
FROM upsert_coins
