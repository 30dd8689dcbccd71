-- uses: scored_posts
WITH by_day AS (
    SELECT timezone('UTC', extracted_at)::DATE AS date, avg(sentiment_score) AS level,
        row_number() OVER (ORDER BY date) AS step
    FROM scored_posts WHERE extracted_at IS NOT NULL GROUP BY date
), figures AS (
    SELECT date, count(*) OVER recent AS days, avg(level) OVER recent AS avg_sentiment,
        regr_slope(level, step) OVER recent AS sentiment_trend
    FROM by_day WINDOW recent AS (ORDER BY date RANGE INTERVAL 7 DAYS PRECEDING)
)
SELECT *, list_filter([
    CASE WHEN avg_sentiment > 0.1 THEN 'positive' WHEN avg_sentiment < -0.1 THEN 'negative' ELSE 'neutral' END,
    CASE WHEN sentiment_trend > 0.01 THEN 'improving' WHEN sentiment_trend < -0.01 THEN 'declining' END,
    CASE WHEN avg_sentiment > 0.2 AND sentiment_trend >= 1e-9 THEN 'momentum' END
], lambda label: label IS NOT NULL) AS insights
FROM figures WHERE days >= 2
