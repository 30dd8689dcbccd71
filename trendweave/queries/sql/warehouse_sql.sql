-- uses: flagged_repos
SELECT split_part(full_name, '/', 1) AS owner, count(DISTINCT id) AS repo_count, count(*) AS snapshot_count,
    max(stars) AS max_stars, max(run_date) AS last_seen
FROM flagged_repos
WHERE ai_related AND run_date BETWEEN '2024-01-01' AND '2024-01-30' AND stars > 100 AND full_name IS NOT NULL
GROUP BY ALL
