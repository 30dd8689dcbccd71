-- uses: extract_posts, extract_repos, extract_coins
SELECT run_date AS analysis_date,
    count(post) AS posts_extracted, count(repo) AS repos_extracted, count(coin) AS coins_extracted,
    count(*) FILTER (post) AS reddit_ai_posts_count,
    count(*) FILTER (repo) AS github_ai_repos_count,
    count(*) FILTER (coin) AS crypto_ai_projects_count,
    avg(sentiment_score) FILTER (post) AS avg_reddit_sentiment,
    avg(stars) FILTER (repo) AS avg_github_stars,
    avg(price_change_24h) FILTER (coin) AS avg_crypto_price_change
FROM (
    SELECT run_date, ai_related AS post, sentiment_score FROM extract_posts
    UNION ALL BY NAME SELECT run_date, ai_related AS repo, stars FROM extract_repos
    UNION ALL BY NAME SELECT run_date, ai_related AS coin, price_change_24h FROM extract_coins
) GROUP BY run_date
