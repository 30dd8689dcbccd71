WITH documents AS (
    SELECT 'reddit_posts' AS table_name, id, run_date, to_json(reddit_posts) AS whole FROM reddit_posts
    UNION ALL SELECT 'github_repos', id::VARCHAR, run_date, to_json(github_repos) FROM github_repos
    UNION ALL SELECT 'crypto_data', id, run_date, to_json(crypto_data) FROM crypto_data
)
SELECT table_name, id, run_date,
    list_filter(json_keys(whole), lambda name: json_type(whole, name) = 'NULL') AS null_columns
FROM documents WHERE len(null_columns) > 0
