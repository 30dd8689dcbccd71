-- The results of the three snapshot tables' suites.
-- uses: dq_table_checks, null_shares, dq_freshness, dq_distribution, filter_violations
-- uses: all_snapshots, scored_posts
WITH limits (table_name, most_nulls) AS (VALUES ('reddit_posts', 15), ('github_repos', 30), ('crypto_data', 10)),
shares AS (
    SELECT * FROM null_shares
    UNION SELECT table_name, 'null_percentage_ai_related', 0 FROM all_snapshots
    UNION SELECT 'reddit_posts', 'null_percentage_sentiment_score', 0 FROM reddit_posts
), flagged_today AS (
    SELECT feed FROM all_snapshots WHERE ai_related AND extracted_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
), broken AS (SELECT rule FROM filter_violations),
conditions (table_name, check_name, holds) AS (VALUES
    ('reddit_posts', 'business_rule_ai_posts_minimum', (SELECT count(*) >= 2 FROM flagged_today WHERE feed = 'posts')),
    ('reddit_posts', 'business_rule_sentiment_range_check',
        NOT EXISTS (FROM scored_posts WHERE abs(sentiment_score) > 1)),
    ('reddit_posts', 'sql_check_reasonable_comment_ratio',
        (SELECT avg(num_comments / score) FILTER (score > 0) < 5 FROM reddit_posts)),
    ('github_repos', 'business_rule_ai_repos_minimum', (SELECT count(*) >= 2 FROM flagged_today WHERE feed = 'repos')),
    ('github_repos', 'business_rule_stars_non_negative', 'stars_non_negative' NOT IN (FROM broken)),
    ('github_repos', 'sql_check_no_future_repos', 'no_future_repos' NOT IN (FROM broken)),
    ('crypto_data', 'business_rule_prices_positive', 'prices_positive' NOT IN (FROM broken)),
    ('crypto_data', 'sql_check_reasonable_price_changes', 'reasonable_price_changes' NOT IN (FROM broken))
)
SELECT * FROM dq_table_checks SEMI JOIN limits USING (table_name)
UNION ALL SELECT * FROM dq_freshness SEMI JOIN limits USING (table_name)
UNION ALL SELECT * FROM dq_distribution WHERE regexp_matches(check_name, '_(score|stars|price)_')
UNION ALL
SELECT table_name, check_name, if(share <= most_nulls, 'PASS', 'WARNING'), share, most_nulls
FROM shares JOIN limits USING (table_name)
UNION ALL
SELECT table_name, check_name, CASE holds WHEN true THEN 'PASS' WHEN false THEN 'FAIL' ELSE 'WARNING' END,
    if(holds, 1, 0), 1
FROM conditions
