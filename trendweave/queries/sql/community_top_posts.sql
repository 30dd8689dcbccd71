-- uses: flagged_posts
WITH best AS (
    SELECT *, date_trunc('week', run_date)::DATE AS week FROM flagged_posts
    WHERE ai_related AND subreddit IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subreddit, week, id ORDER BY score DESC, run_date DESC) = 1
)
SELECT subreddit, week, row_number() OVER (PARTITION BY subreddit, week ORDER BY score DESC, id)::INT AS position,
    id, run_date, title, score
FROM best QUALIFY position <= 10
