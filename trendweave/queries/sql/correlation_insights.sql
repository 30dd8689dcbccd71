-- uses: rolling_correlations
WITH labelled AS (
    SELECT analysis_date, list_filter([
        if(reddit_github_correlation > 0.5, 'strong_positive', NULL),
        if(reddit_github_correlation < -0.5, 'strong_negative', NULL),
        if(reddit_crypto_correlation > 0.3, 'moderate_social_market', NULL),
        if(github_crypto_correlation > 0.4, 'moderate_dev_market', NULL)
    ], lambda label: label IS NOT NULL) AS earned, if(len(earned) = 0, ['weak'], earned) AS labels
    FROM rolling_correlations
)
SELECT analysis_date, generate_subscripts(labels, 1)::INT AS position, unnest(labels) AS label FROM labelled
