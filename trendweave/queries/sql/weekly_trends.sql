-- uses: daily_counts, rolling_correlations
SELECT date_trunc('week', analysis_date)::DATE AS week, avg(posts) AS avg_reddit_posts,
    avg(repos) AS avg_github_repos, avg(coins) AS avg_crypto_projects,
    avg(reddit_github_correlation) AS avg_reddit_github_corr
FROM daily_counts JOIN rolling_correlations USING (analysis_date)
GROUP BY ALL ORDER BY week DESC
