SELECT table_name, check_name, if(found >= minimum, 'PASS', 'FAIL') AS status, found::DOUBLE AS metric_value,
    minimum::DOUBLE AS threshold
FROM (VALUES
    ('reddit_posts', 'table_exists', 1, 1),
    ('reddit_posts', 'record_count', (SELECT count(*) FROM reddit_posts), 5),
    ('github_repos', 'table_exists', 1, 1),
    ('github_repos', 'record_count', (SELECT count(*) FROM github_repos), 5),
    ('crypto_data', 'table_exists', 1, 1),
    ('crypto_data', 'record_count', (SELECT count(*) FROM crypto_data), 20),
    ('correlation_analysis', 'table_exists', 1, 1),
    ('correlation_analysis', 'record_count', 0, 1),
    ('reddit_posts_previous', 'table_exists', 0, 1)
) AS checks (table_name, check_name, found, minimum)
