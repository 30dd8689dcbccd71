-- uses: scored_posts
SELECT row_number() OVER (ORDER BY score DESC NULLS FIRST, id, run_date)::INT AS position,
    id, run_date, title, score, round(sentiment_score::DECIMAL(20, 12), 3)::DOUBLE AS sentiment, subreddit
FROM scored_posts WHERE ai_related AND timezone('UTC', extracted_at)::DATE = '2024-01-30'
QUALIFY position <= 10
