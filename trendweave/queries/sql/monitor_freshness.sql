-- uses: all_snapshots
SELECT table_name, count(id) AS total_records, max(extracted_at) AS latest_data,
    (epoch_us(TIMESTAMPTZ '2024-01-30 23:59:59+00') - epoch_us(latest_data)) / 3.6e9 AS hours_old,
    coalesce(hours_old > 25, true) AS alert
FROM unnest(['reddit_posts', 'github_repos', 'crypto_data']) AS tables (table_name)
LEFT JOIN all_snapshots USING (table_name) GROUP BY table_name
