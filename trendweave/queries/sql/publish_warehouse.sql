-- uses: flagged_posts, flagged_repos, flagged_coins, landed_posts, landed_repos, landed_coins
WITH sightings AS (
    SELECT 'reddit_posts' AS table_name, id, run_date, ai_related, score AS measure,
        NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS request_seq, NULL::INT AS pos
    FROM flagged_posts
    UNION ALL SELECT 'github_repos', id::VARCHAR, run_date, ai_related, stars, NULL, NULL, NULL FROM flagged_repos
    UNION ALL SELECT 'crypto_data', id, run_date, ai_related, market_cap_rank, NULL, NULL, NULL FROM flagged_coins
    UNION ALL SELECT 'reddit_posts', id, run_date, ai_related, score, extracted_at, request_seq, pos FROM landed_posts
    UNION ALL
    SELECT 'github_repos', id::VARCHAR, run_date, ai_related, stars, extracted_at, request_seq, pos FROM landed_repos
    UNION ALL
    SELECT 'crypto_data', id, run_date, ai_related, market_cap_rank, extracted_at, request_seq, pos FROM landed_coins
), stages (stage) AS (VALUES (1), (2), (3)),
held AS (
    SELECT * FROM stages, sightings
    WHERE fetched_at IS NULL OR stage = 3 OR (stage = 2 AND fetched_at < TIMESTAMPTZ '2024-01-28 00:00:00+00')
    QUALIFY row_number() OVER (
        PARTITION BY stage, table_name, id, run_date ORDER BY request_seq DESC NULLS LAST, pos DESC
    ) = 1
)
SELECT stage, table_name, count(id) AS row_count, count(*) FILTER (ai_related) AS flagged_count,
    sum(measure)::BIGINT AS measure_sum
FROM stages CROSS JOIN (VALUES ('reddit_posts'), ('github_repos'), ('crypto_data')) AS names (table_name)
LEFT JOIN held USING (stage, table_name) GROUP BY ALL
UNION ALL
SELECT stage, 'correlation_analysis', count(DISTINCT run_date), count(*) FILTER (ai_related), NULL
FROM stages LEFT JOIN (FROM held WHERE stage > 1) USING (stage) GROUP BY stage
UNION ALL
SELECT stage, 'data_quality_metrics', (SELECT count(*) FROM data_quality_metrics), NULL, NULL FROM stages
