-- uses: flagged_posts
WITH training AS (SELECT * FROM flagged_posts WHERE run_date BETWEEN '2023-12-31' AND '2024-01-30'),
community_days AS (
    SELECT DISTINCT subreddit, unnest((SELECT list(DISTINCT run_date) FROM training)) AS run_date
    FROM training WHERE ai_related AND subreddit IS NOT NULL
), series AS (
    SELECT subreddit, run_date - DATE '2024-01-30' AS x, count(*) FILTER (ai_related) AS y
    FROM community_days LEFT JOIN training USING (subreddit, run_date) GROUP BY ALL
), lines AS (
    SELECT subreddit, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level, unnest(range(1, 8))::INT AS ahead
    FROM series GROUP BY subreddit HAVING count(*) >= 3
)
SELECT subreddit, DATE '2024-01-30' + ahead AS forecast_date, slope AS trend_per_day,
    greatest(level + slope * ahead, 0) AS forecast
FROM lines
