-- uses: daily_metrics
WITH measures AS (
    UNPIVOT daily_metrics
    ON github_ai_repos_count, avg_github_stars, crypto_ai_projects_count, avg_crypto_price_change
    INTO NAME measure VALUE amount
), shifts AS (
    SELECT measure, unnest([0, 1]) AS lag_days
    FROM unnest(['github_ai_repos_count', 'avg_github_stars', 'crypto_ai_projects_count',
        'avg_crypto_price_change']) AS names (measure)
)
SELECT shifts.measure, lag_days, count(amount) AS data_points,
    if(data_points >= 3, nullif(corr(amount, x.avg_reddit_sentiment), 'NaN'), NULL) AS correlation,
    if(correlation IS NOT NULL, regr_slope(amount, x.avg_reddit_sentiment), NULL) AS slope
FROM shifts
LEFT JOIN daily_metrics AS x ON x.avg_reddit_sentiment IS NOT NULL
LEFT JOIN measures AS y ON y.measure = shifts.measure AND y.analysis_date = x.analysis_date + lag_days
GROUP BY shifts.measure, lag_days
