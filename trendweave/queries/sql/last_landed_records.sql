-- uses: extract_posts, landed_repos, extract_coins
SELECT * FROM (
    SELECT 'reddit_posts' AS table_name, * FROM extract_posts
    UNION ALL BY NAME SELECT 'github_repos' AS table_name, * REPLACE (id::VARCHAR AS id) FROM landed_repos
    UNION ALL BY NAME SELECT 'crypto_data' AS table_name, * FROM extract_coins
) QUALIFY row_number() OVER (PARTITION BY table_name, id, run_date ORDER BY request_seq DESC, pos DESC) = 1
