-- uses: scored_posts
WITH latest AS (SELECT * FROM scored_posts QUALIFY run_date = max(run_date) OVER (PARTITION BY id))
SELECT subreddit, count(*) AS post_count, count(*) FILTER (ai_related) AS ai_post_count,
    sum(if(ai_related, coalesce(score, 0)::BIGINT + coalesce(num_comments, 0), 0))::BIGINT AS engagement,
    engagement / nullif(sum(engagement) OVER (), 0) AS engagement_share,
    median(score::DOUBLE) FILTER (ai_related) AS median_score,
    avg(sentiment_score) FILTER (ai_related) AS avg_sentiment
FROM latest WHERE subreddit IS NOT NULL GROUP BY subreddit
