-- uses: last_landed_records
SELECT run_date AS analysis_date,
    count(*) FILTER (ai_related AND table_name = 'reddit_posts') AS reddit_ai_posts_count,
    count(*) FILTER (ai_related AND table_name = 'github_repos') AS github_ai_repos_count,
    count(*) FILTER (ai_related AND table_name = 'crypto_data') AS crypto_ai_projects_count,
    avg(sentiment_score) FILTER (ai_related) AS avg_reddit_sentiment,
    avg(stars) FILTER (ai_related) AS avg_github_stars,
    avg(price_change_24h) FILTER (ai_related) AS avg_crypto_price_change
FROM last_landed_records GROUP BY run_date
