-- uses: scored_posts
WITH by_day AS (
    SELECT subreddit, run_date - DATE '2024-01-23' AS day, count(*) AS posts, avg(sentiment_score) AS level
    FROM scored_posts
    WHERE ai_related AND subreddit IS NOT NULL AND run_date BETWEEN '2024-01-23' AND '2024-01-30' GROUP BY ALL
)
SELECT subreddit, count(*) AS days, sum(posts)::BIGINT AS post_count,
    avg(level) AS avg_sentiment, regr_slope(level, day) AS trend_per_day,
    CASE WHEN avg_sentiment > 0.1 + 1e-9 THEN 'positive' WHEN avg_sentiment < -0.1 - 1e-9 THEN 'negative'
        ELSE 'neutral' END AS mood,
    CASE WHEN trend_per_day > 0.01 + 1e-9 THEN 'improving' WHEN trend_per_day < -0.01 - 1e-9 THEN 'declining'
        ELSE 'steady' END AS movement
FROM by_day GROUP BY subreddit HAVING days >= 2
