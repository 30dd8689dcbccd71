-- uses: flagged_repos
SELECT * FROM flagged_repos QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
