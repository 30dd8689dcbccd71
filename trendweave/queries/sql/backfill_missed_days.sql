-- uses: merged_snapshots, all_snapshots
WITH missed AS (
    SELECT table_name, DATE '2023-12-01' + unnest(range(61))::INT AS run_date
    FROM (VALUES ('reddit_posts'), ('github_repos'), ('crypto_data')) AS tables (table_name)
    EXCEPT SELECT table_name, run_date FROM all_snapshots
)
SELECT table_name, run_date, if(count(id) > 0, 'filled', 'still_missing') AS status,
    count(id) AS rows_loaded, count(*) FILTER (ai_related) AS flagged_loaded
FROM missed LEFT JOIN merged_snapshots USING (table_name, run_date) GROUP BY ALL
