-- uses: merged_snapshots, all_snapshots
WITH days AS (
    SELECT run_date,
        count(*) FILTER (ai_related AND table_name = 'reddit_posts') AS posts,
        count(*) FILTER (ai_related AND table_name = 'github_repos') AS repos,
        count(*) FILTER (ai_related AND table_name = 'crypto_data') AS coins,
        avg(sentiment_score) FILTER (ai_related) AS avg_reddit_sentiment,
        avg(stars) FILTER (ai_related) AS avg_github_stars,
        avg(price_change_24h) FILTER (ai_related) AS avg_crypto_price_change
    FROM merged_snapshots GROUP BY run_date
), correlated AS (
    SELECT *, if(count(*) OVER recent >= 3, list_transform(
        [corr(posts, repos) OVER recent, corr(posts, coins) OVER recent, corr(repos, coins) OVER recent],
        lambda r: round(nullif(r, 'NaN'), 4)::DECIMAL(5, 4)
    ), NULL) AS pairs
    FROM days WINDOW recent AS (ORDER BY run_date RANGE INTERVAL 30 DAYS PRECEDING)
)
SELECT run_date AS analysis_date,
    posts AS reddit_ai_posts_count, repos AS github_ai_repos_count, coins AS crypto_ai_projects_count,
    pairs[1] AS reddit_github_correlation,
    pairs[2] AS reddit_crypto_correlation,
    pairs[3] AS github_crypto_correlation,
    if(run_date IN (SELECT run_date FROM all_snapshots),
        TIMESTAMPTZ '2024-01-30 12:00:00+00', TIMESTAMPTZ '2024-01-30 23:59:59+00') AS analysis_timestamp,
    avg_reddit_sentiment, avg_github_stars, avg_crypto_price_change
FROM correlated
