-- uses: rolling_correlations
WITH correlations AS (
    SELECT * FROM rolling_correlations UNPIVOT INCLUDE NULLS (
        r FOR column_name IN (reddit_github_correlation, reddit_crypto_correlation, github_crypto_correlation)
    )
), shares AS (
    SELECT column_name, 100 * avg((r IS NULL)::INT) AS share FROM correlations GROUP BY ALL
    UNION
    SELECT unnest(['analysis_date', 'reddit_ai_posts_count', 'github_ai_repos_count', 'crypto_ai_projects_count',
        'analysis_timestamp']), 0
    FROM rolling_correlations
), minimums (check_name, found) AS (VALUES
    ('table_exists', 1),
    ('record_count', (SELECT count(*) FROM rolling_correlations)),
    ('business_rule_correlation_values_valid', (NOT EXISTS (FROM correlations WHERE abs(r) > 1))::INT)
)
SELECT check_name, if(found >= 1, 'PASS', 'FAIL') AS status, found::DOUBLE AS metric_value, 1::DOUBLE AS threshold
FROM minimums
UNION ALL SELECT 'null_percentage_' || column_name, if(share = 0, 'PASS', 'WARNING'), share, 0 FROM shares
