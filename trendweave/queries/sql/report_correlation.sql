-- uses: daily_counts
WITH figures AS (
    SELECT count(*) AS data_points,
        corr(posts, repos) AS reddit_github_correlation,
        corr(posts, coins) AS reddit_crypto_correlation,
        corr(repos, coins) AS github_crypto_correlation,
        regr_slope(posts, step) AS reddit_trend,
        regr_slope(repos, step) AS github_trend,
        regr_slope(coins, step) AS crypto_trend
    FROM (
        SELECT *, row_number() OVER (ORDER BY analysis_date) AS step
        FROM daily_counts WHERE analysis_date BETWEEN '2023-12-31' AND '2024-01-30'
    )
), guarded AS (
    SELECT if(data_points >= 3, 'ok', 'Insufficient data') AS status, data_points,
        if(data_points >= 3, nullif(COLUMNS('.*_correlation|.*_trend'), 'NaN'), NULL) AS "\0"
    FROM figures
)
SELECT *, ['Decreasing', 'Increasing'][1 + (COLUMNS('(.*)_trend') >= 1e-9)::INT] AS "\1_direction",
    if(status = 'ok', coalesce(nullif(list_filter([
        if(reddit_github_correlation > 0.5, 'strong_positive', NULL),
        if(reddit_github_correlation < -0.5, 'strong_negative', NULL),
        if(reddit_crypto_correlation > 0.3, 'moderate_social_market', NULL),
        if(github_crypto_correlation > 0.4, 'moderate_dev_market', NULL)
    ], lambda label: label IS NOT NULL), []), ['weak']), NULL) AS insights
FROM guarded
