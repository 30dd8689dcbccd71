-- uses: flagged_posts, flagged_repos, flagged_coins
SELECT 'posts' AS feed, 'reddit_posts' AS table_name, id, run_date, extracted_at, text, ai_related
FROM flagged_posts
UNION ALL SELECT 'repos', 'github_repos', id::VARCHAR, run_date, extracted_at, text, ai_related FROM flagged_repos
UNION ALL SELECT 'coins', 'crypto_data', id, run_date, extracted_at, text, ai_related FROM flagged_coins
