-- uses: daily_counts, rolling_correlations
SELECT analysis_date,
    posts AS reddit_ai_posts_count, repos AS github_ai_repos_count, coins AS crypto_ai_projects_count,
    reddit_github_correlation, reddit_crypto_correlation, github_crypto_correlation
FROM daily_counts JOIN rolling_correlations USING (analysis_date) WHERE analysis_date = '2024-01-30'
