-- uses: scored_posts
SELECT timezone('UTC', extracted_at)::DATE AS date, avg(sentiment_score) AS avg_sentiment,
    count(*) AS post_count, count(*) FILTER (ai_related) AS ai_post_count
FROM scored_posts
WHERE extracted_at BETWEEN TIMESTAMPTZ '2024-01-23 00:00:00+00' AND TIMESTAMPTZ '2024-01-30 23:59:59+00'
GROUP BY ALL ORDER BY date
