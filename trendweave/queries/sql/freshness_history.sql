-- uses: all_snapshots
WITH checks AS (
    SELECT table_name, TIMESTAMPTZ '2023-12-01 00:00:00+00' + to_hours(6 * unnest(range(61 * 4))) AS checked_at
    FROM unnest(['reddit_posts', 'github_repos', 'crypto_data']) AS tables (table_name)
)
SELECT checks.table_name, checked_at, count(id) AS total_records, max(extracted_at) AS latest_data,
    (epoch_us(checked_at) - epoch_us(latest_data)) / 3.6e9 AS hours_old, coalesce(hours_old > 25, true) AS alert
FROM checks LEFT JOIN all_snapshots AS seen ON seen.table_name = checks.table_name AND extracted_at <= checked_at
GROUP BY checks.table_name, checked_at
