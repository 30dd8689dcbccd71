-- uses: flagged_repos
SELECT id, run_date, ai_related FROM flagged_repos
