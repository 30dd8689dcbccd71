-- uses: daily_counts
SELECT analysis_date, count(*) OVER recent AS data_points,
    if(data_points >= 3, round(nullif(corr(posts, repos) OVER recent, 'NaN'), 4), NULL)::DECIMAL(5, 4)
        AS reddit_github_correlation,
    if(data_points >= 3, round(nullif(corr(posts, coins) OVER recent, 'NaN'), 4), NULL)::DECIMAL(5, 4)
        AS reddit_crypto_correlation,
    if(data_points >= 3, round(nullif(corr(repos, coins) OVER recent, 'NaN'), 4), NULL)::DECIMAL(5, 4)
        AS github_crypto_correlation
FROM daily_counts WINDOW recent AS (ORDER BY analysis_date RANGE INTERVAL 30 DAYS PRECEDING)
