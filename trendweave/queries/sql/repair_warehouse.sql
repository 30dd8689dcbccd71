-- uses: scored_posts, flagged_repos, flagged_coins, filter_violations, snapshot_suite_results
WITH kept_so_far AS (
    SELECT 'reddit_posts' AS table_name, id, run_date, extracted_at, ai_related, sentiment_score AS measure
    FROM scored_posts
    UNION ALL SELECT 'github_repos', id::VARCHAR, run_date, extracted_at, ai_related, stars FROM flagged_repos
    UNION ALL SELECT 'crypto_data', id, run_date, extracted_at, ai_related, price_change_24h FROM flagged_coins
), judged AS (
    SELECT *, ai_related AND removed IS NULL AS counted
    FROM kept_so_far LEFT JOIN (SELECT DISTINCT table_name, id, run_date, true AS removed FROM filter_violations)
    USING (table_name, id, run_date)
), days AS (
    SELECT run_date AS analysis_date,
        count(*) FILTER (counted AND table_name = 'reddit_posts') AS posts,
        count(*) FILTER (counted AND table_name = 'github_repos') AS repos,
        count(*) FILTER (counted AND table_name = 'crypto_data') AS coins,
        avg(measure) FILTER (counted AND table_name = 'reddit_posts') AS avg_reddit_sentiment,
        avg(measure) FILTER (counted AND table_name = 'github_repos') AS avg_github_stars,
        avg(measure) FILTER (counted AND table_name = 'crypto_data') AS avg_crypto_price_change,
        count(*) FILTER (removed AND table_name = 'github_repos') AS repos_removed,
        count(*) FILTER (removed AND table_name = 'crypto_data') AS coins_removed
    FROM judged GROUP BY run_date
), correlated AS (
    SELECT *, if(count(*) OVER recent >= 3, list_transform(
        [corr(posts, repos) OVER recent, corr(posts, coins) OVER recent, corr(repos, coins) OVER recent],
        lambda r: round(nullif(r, 'NaN'), 4)::DECIMAL(5, 4)
    ), NULL) AS pairs
    FROM days WINDOW recent AS (ORDER BY analysis_date RANGE INTERVAL 30 DAYS PRECEDING)
), still_failing (check_name) AS (
    SELECT check_name FROM snapshot_suite_results WHERE table_name = 'reddit_posts' AND status = 'FAIL'
    UNION ALL
    SELECT 'record_count' FROM judged WHERE removed IS NULL AND table_name = 'github_repos' HAVING count(*) < 5
    UNION ALL
    SELECT 'record_count' FROM judged WHERE removed IS NULL AND table_name = 'crypto_data' HAVING count(*) < 20
    UNION ALL
    SELECT 'business_rule_ai_repos_minimum' FROM judged
    WHERE counted AND table_name = 'github_repos' AND extracted_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
    HAVING count(*) < 2
)
SELECT analysis_date,
    posts AS reddit_ai_posts_count, repos AS github_ai_repos_count, coins AS crypto_ai_projects_count,
    pairs[1] AS reddit_github_correlation, pairs[2] AS reddit_crypto_correlation, pairs[3] AS github_crypto_correlation,
    avg_reddit_sentiment, avg_github_stars, avg_crypto_price_change, repos_removed, coins_removed,
    ARRAY(SELECT check_name FROM snapshot_suite_results WHERE status = 'FAIL' ORDER BY 1) AS failed_before,
    ARRAY(SELECT check_name FROM still_failing ORDER BY 1) AS failed_after
FROM correlated
