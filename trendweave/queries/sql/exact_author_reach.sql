-- The true numbers that approx_author_reach estimates.
-- uses: flagged_posts
SELECT day AS run_date, lookback_days, count(author) AS post_rows, count(DISTINCT author) AS authors
FROM (SELECT DISTINCT run_date AS day, unnest([0, 7, 30]) AS lookback_days FROM reddit_posts)
LEFT JOIN flagged_posts AS post
    ON post.run_date BETWEEN day - lookback_days AND day AND ai_related AND author <> '[deleted]'
GROUP BY day, lookback_days
