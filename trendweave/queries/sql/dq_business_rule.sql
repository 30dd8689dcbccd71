SELECT 'business_rule_' || name AS check_name,
    CASE WHEN name = 'broken' THEN 'WARNING' WHEN answer = expected THEN 'PASS' ELSE 'FAIL' END AS status,
    answer::DOUBLE AS metric_value, expected::DOUBLE AS threshold
FROM (VALUES
    ('unique_post_keys',
        (SELECT count(*) FROM (SELECT id, run_date FROM reddit_posts GROUP BY ALL HAVING count(*) > 1)), 0),
    ('unique_backup_keys',
        (SELECT count(*) FROM (SELECT id, run_date FROM github_repos_previous GROUP BY ALL HAVING count(*) > 1)), 0),
    ('stars_non_negative', (SELECT (count(*) FILTER (stars < 0) = 0)::INT FROM github_repos), 1),
    ('future_top_score', (SELECT max(score) FROM reddit_posts WHERE run_date > '2024-01-30'), 0),
    ('broken', NULL, 1)
) AS rules (name, answer, expected)
