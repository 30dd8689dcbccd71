SELECT 'Reddit' AS source, count(*) AS records
FROM reddit_posts WHERE timezone('UTC', extracted_at)::DATE = '2024-01-30'
UNION ALL SELECT 'GitHub', count(*) FROM github_repos WHERE timezone('UTC', extracted_at)::DATE = '2024-01-30'
UNION ALL SELECT 'Crypto', count(*) FROM crypto_data WHERE timezone('UTC', extracted_at)::DATE = '2024-01-30'
