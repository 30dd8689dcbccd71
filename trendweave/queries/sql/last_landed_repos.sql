-- uses: landed_repos
SELECT * FROM landed_repos
QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY request_seq DESC, pos DESC) = 1
