-- uses: unmatched_repo_keys
WITH sides AS (
    SELECT * FROM (SELECT 1 AS side, * FROM github_repos UNION ALL SELECT 2, * FROM github_repos_previous) AS seen
    SEMI JOIN unmatched_repo_keys AS unmatched
        ON seen.id IS NOT DISTINCT FROM unmatched.id AND seen.run_date IS NOT DISTINCT FROM unmatched.run_date
), cells AS (
    UNPIVOT (SELECT side, id, run_date, [COLUMNS(* EXCLUDE (side, id, run_date))::VARCHAR] AS "\0" FROM sides)
    ON COLUMNS(* EXCLUDE (side, id, run_date)) INTO NAME column_name VALUE cell
), by_column AS (
    SELECT id, run_date, column_name, count(*) FILTER (side = 1) AS source_count,
        count(*) FILTER (side = 2) AS target_count, count(DISTINCT cell) > 1 AND count(DISTINCT side) = 2 AS differs
    FROM cells GROUP BY id, run_date, column_name
)
SELECT id, run_date,
    CASE WHEN target_count = 0 THEN 'source_only' WHEN source_count = 0 THEN 'target_only'
        WHEN bool_or(differs) THEN 'changed' ELSE 'repeated' END AS difference,
    source_count, target_count, coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS changed_columns
FROM by_column GROUP BY id, run_date, source_count, target_count
