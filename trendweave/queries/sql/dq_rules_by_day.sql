-- uses: all_snapshots, filter_violations
WITH violating AS (SELECT DISTINCT table_name, id, run_date, true AS broken FROM filter_violations),
ratios AS (
    SELECT 'reddit_posts' AS table_name, id, run_date, num_comments / score AS ratio FROM reddit_posts WHERE score > 0
)
SELECT table_name, run_date, count(*) AS row_count, count(*) FILTER (ai_related) AS flagged_count,
    count(broken) AS violating_rows, avg(ratio) AS comment_ratio,
    if(row_count < if(table_name = 'crypto_data', 20, 5) OR (flagged_count < 2 AND table_name <> 'crypto_data')
        OR violating_rows > 0 OR comment_ratio >= 5, 'FAIL', 'PASS') AS status
FROM all_snapshots
LEFT JOIN violating USING (table_name, id, run_date)
LEFT JOIN ratios USING (table_name, id, run_date)
GROUP BY table_name, run_date
