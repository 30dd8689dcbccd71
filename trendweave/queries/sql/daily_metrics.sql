-- uses: daily_counts, scored_posts, flagged_repos, flagged_coins
SELECT analysis_date,
    posts AS reddit_ai_posts_count, repos AS github_ai_repos_count, coins AS crypto_ai_projects_count,
    (SELECT avg(sentiment_score) FROM scored_posts WHERE ai_related AND run_date = analysis_date)
        AS avg_reddit_sentiment,
    (SELECT avg(stars) FROM flagged_repos WHERE ai_related AND run_date = analysis_date) AS avg_github_stars,
    (SELECT avg(price_change_24h) FROM flagged_coins WHERE ai_related AND run_date = analysis_date)
        AS avg_crypto_price_change
FROM daily_counts
