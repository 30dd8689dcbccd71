-- uses: unmatched_repo_keys
SELECT run_date, count(*) FILTER (side = 'copy') AS rows_before, count(*) FILTER (side = 'table') AS rows_after,
    (sum(stars) FILTER (side = 'copy'))::BIGINT AS stars_before,
    (sum(stars) FILTER (side = 'table'))::BIGINT AS stars_after, bool_or(side = 'unmatched') AS rewritten
FROM (
    SELECT 'table' AS side, run_date, stars FROM github_repos
    UNION ALL SELECT 'copy', run_date, stars FROM github_repos_previous
    UNION ALL SELECT 'unmatched', run_date, NULL FROM unmatched_repo_keys
)
GROUP BY run_date
