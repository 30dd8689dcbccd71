-- uses: last_landed_repos
SELECT id, run_date, * EXCLUDE (id, run_date, pos, extracted_at) FROM last_landed_repos
