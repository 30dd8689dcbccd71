WITH cells AS (
    UNPIVOT (
        SELECT side, id, run_date, [COLUMNS(* EXCLUDE (side, id, run_date))::VARCHAR] AS "\0"
        FROM (SELECT 1 AS side, * FROM github_repos UNION ALL SELECT 2, * FROM github_repos_previous)
    ) ON COLUMNS(* EXCLUDE (side, id, run_date)) INTO NAME column_name VALUE cell
), shared AS (
    SELECT column_name, count(DISTINCT cell) AS versions FROM cells
    GROUP BY column_name, id, run_date HAVING count(DISTINCT side) = 2
)
SELECT column_name, count(versions) AS shared_keys, count(*) FILTER (versions > 1) AS differing_keys
FROM (SELECT column_name FROM (DESCRIBE github_repos)) LEFT JOIN shared USING (column_name)
WHERE column_name NOT IN ('id', 'run_date') GROUP BY ALL
