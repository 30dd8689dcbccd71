-- uses: daily_sentiment
WITH figures AS (
    SELECT count(*) AS days, avg(level) AS avg_sentiment, regr_slope(level, step) AS sentiment_trend,
        if(sentiment_trend >= 1e-9, 'Improving', 'Declining') AS direction,
        sum(ai_post_count)::BIGINT AS total_ai_posts, avg(post_count) AS avg_posts_per_day
    FROM (SELECT * RENAME (avg_sentiment AS level), row_number() OVER (ORDER BY date) AS step FROM daily_sentiment)
)
SELECT *, list_filter([
    CASE WHEN avg_sentiment > 0.1 THEN 'positive' WHEN avg_sentiment < -0.1 THEN 'negative' ELSE 'neutral' END,
    CASE WHEN sentiment_trend > 0.01 THEN 'improving' WHEN sentiment_trend < -0.01 THEN 'declining' END,
    CASE WHEN avg_sentiment > 0.2 AND direction = 'Improving' THEN 'momentum' END
], lambda label: label IS NOT NULL) AS insights
FROM figures WHERE days >= 2
