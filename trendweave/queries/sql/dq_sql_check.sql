SELECT 'sql_check_' || name AS check_name,
    CASE WHEN answer > 0 THEN 'PASS' WHEN answer <= 0 THEN 'FAIL' ELSE 'WARNING' END AS status,
    coalesce(answer, 0) AS metric_value, 1::DOUBLE AS threshold
FROM (VALUES
    ('no_future_repos',
        (SELECT count(*) FILTER (created_at > TIMESTAMPTZ '2024-01-30 23:59:59+00') = 0 FROM github_repos)::DOUBLE),
    ('has_posts', (SELECT count(*) > 0 FROM reddit_posts)::DOUBLE),
    ('communities', (SELECT count(DISTINCT subreddit) FROM reddit_posts)::DOUBLE),
    ('lowest_price', (SELECT min(current_price) FROM crypto_data)::DOUBLE),
    ('last_language', NULL),
    ('future_volume', (SELECT sum(volume_24h) FROM crypto_data WHERE run_date > '2024-01-30')::DOUBLE)
) AS checks (name, answer)
