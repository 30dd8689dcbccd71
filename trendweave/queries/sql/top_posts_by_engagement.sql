-- uses: scored_posts
SELECT row_number() OVER (ORDER BY score::BIGINT + num_comments DESC NULLS FIRST, id, run_date)::INT AS position,
    id, run_date, title, score, num_comments, sentiment_score, subreddit, created_utc
FROM scored_posts WHERE ai_related QUALIFY position <= 20
