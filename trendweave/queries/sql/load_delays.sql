-- uses: all_snapshots
SELECT table_name, run_date, count(*) AS row_count,
    count(*) FILTER (timezone('UTC', extracted_at)::DATE > run_date) AS late_rows,
    count(*) - count(extracted_at) AS unstamped_rows,
    (timezone('UTC', max(extracted_at))::DATE - run_date)::INT AS longest_delay_days
FROM all_snapshots GROUP BY table_name, run_date
