WITH source_keys AS (
    SELECT 'id' AS key_columns, id, NULL AS run_date FROM github_repos
    UNION SELECT 'id,run_date', id, run_date FROM github_repos
), target_keys AS (
    SELECT 'id' AS key_columns, id, NULL AS run_date FROM github_repos_previous
    UNION SELECT 'id,run_date', id, run_date FROM github_repos_previous
), placed AS (
    SELECT key_columns, 'source' AS side FROM (FROM source_keys EXCEPT FROM target_keys)
    UNION ALL SELECT key_columns, 'target' FROM (FROM target_keys EXCEPT FROM source_keys)
    UNION ALL SELECT key_columns, 'both' FROM (FROM source_keys INTERSECT FROM target_keys)
), sizes AS (
    SELECT unnest(['id', 'id,run_date']) AS key_columns, (SELECT count(*) FROM github_repos) AS source_count,
        (SELECT count(*) FROM github_repos_previous) AS target_count
)
SELECT key_columns, source_count, target_count,
    100 * abs(source_count - target_count) / nullif(target_count, 0) AS difference_percentage,
    if(20 * abs(source_count - target_count) > target_count, 'WARNING', 'PASS') AS status,
    count(*) FILTER (side = 'source') AS source_only_keys, count(*) FILTER (side = 'target') AS target_only_keys,
    count(*) FILTER (side = 'both') AS shared_keys
FROM sizes LEFT JOIN placed USING (key_columns) GROUP BY ALL
