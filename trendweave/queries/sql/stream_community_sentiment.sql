-- uses: scored_landed_posts
WITH last_records AS (
    SELECT *, to_timestamp(floor(epoch(extracted_at) / 21600) * 21600) AS window_start
    FROM scored_landed_posts WHERE subreddit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY window_start, subreddit, id ORDER BY request_seq DESC, pos DESC) = 1
)
SELECT window_start, subreddit, count(*) AS post_count, count(*) FILTER (ai_related) AS ai_post_count,
    avg(sentiment_score) AS avg_sentiment
FROM last_records GROUP BY ALL
