-- How many times each response landed.
SELECT 'posts' AS feed, request_seq, count(*) AS times FROM post_payloads GROUP BY ALL
UNION ALL SELECT 'repos', request_seq, count(*) FROM repo_payloads GROUP BY ALL
UNION ALL SELECT 'coins', request_seq, count(*) FROM coin_payloads GROUP BY ALL
