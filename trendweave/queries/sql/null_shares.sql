-- The percentage of nulls in each checked column of the tables as given.
WITH shares AS (
    SELECT 'reddit_posts' AS checked, 100 * (count(*) - count(COLUMNS(*))) / nullif(count(*), 0) AS "\0"
    FROM reddit_posts
    UNION ALL BY NAME
    SELECT 'github_repos' AS checked, 100 * (count(*) - count(COLUMNS(*))) / nullif(count(*), 0) AS "\0"
    FROM github_repos
    UNION ALL BY NAME
    SELECT 'crypto_data' AS checked, 100 * (count(*) - count(COLUMNS(*))) / nullif(count(*), 0) AS "\0"
    FROM crypto_data
    UNION ALL BY NAME
    SELECT 'data_quality_metrics' AS checked, 100 * (count(*) - count(COLUMNS(*))) / nullif(count(*), 0) AS "\0"
    FROM data_quality_metrics
)
SELECT checked AS table_name, 'null_percentage_' || column_name AS check_name, share
FROM (UNPIVOT shares ON COLUMNS(* EXCLUDE (checked)) INTO NAME column_name VALUE share)
WHERE column_name NOT IN ('id', 'created_at', 'updated_at', 'extracted_at')
