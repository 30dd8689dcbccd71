-- uses: merged_snapshots
SELECT table_name, run_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (ai_related) AS flagged_count,
    sum(coalesce(score, stars, market_cap_rank))::BIGINT AS measure_sum
FROM merged_snapshots GROUP BY ALL
