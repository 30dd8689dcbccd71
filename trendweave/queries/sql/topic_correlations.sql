-- uses: topic_daily_counts
WITH figures AS (
    SELECT topic, count(*) AS data_points,
        corr(post_count, repo_count) AS post_repo_correlation,
        corr(post_count, coin_count) AS post_coin_correlation,
        corr(repo_count, coin_count) AS repo_coin_correlation,
        regr_slope(post_count, step) AS post_trend,
        regr_slope(repo_count, step) AS repo_trend,
        regr_slope(coin_count, step) AS coin_trend
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic ORDER BY analysis_date) AS step
        FROM topic_daily_counts WHERE analysis_date BETWEEN '2023-12-31' AND '2024-01-30'
    ) GROUP BY topic
)
SELECT topic, data_points, if(data_points >= 3, nullif(COLUMNS('.*_correlation|.*_trend'), 'NaN'), NULL) AS "\0"
FROM figures
