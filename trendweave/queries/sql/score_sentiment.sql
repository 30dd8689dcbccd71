-- uses: scored_posts
SELECT id, run_date, sentiment_score FROM scored_posts
