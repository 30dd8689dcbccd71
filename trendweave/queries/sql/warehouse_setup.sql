-- uses: scored_posts, flagged_repos, flagged_coins, upsert_daily
WITH described AS (
    SELECT 'reddit_posts' AS table_name,
        {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM (SELECT * EXCLUDE (text) FROM scored_posts)
    UNION ALL BY NAME
    SELECT 'github_repos' AS table_name,
        {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM (SELECT * EXCLUDE (text) FROM flagged_repos)
    UNION ALL BY NAME
    SELECT 'crypto_data' AS table_name,
        {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM (SELECT * EXCLUDE (text) FROM flagged_coins)
    UNION ALL BY NAME
    SELECT 'data_quality_metrics' AS table_name,
        {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS " \0"
    FROM data_quality_metrics
    UNION ALL BY NAME
    SELECT 'correlation_analysis' AS table_name,
        {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM upsert_daily WHERE false
)
SELECT table_name, trim(column_name) AS column_name,
    CASE found.kind WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(found.kind) END AS data_type,
    found.total AS row_count, found.filled AS non_null_count
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE found)
