-- uses: upsert_daily, upsert_posts, upsert_repos, upsert_coins
SELECT * EXCLUDE (analysis_timestamp), (
    SELECT count(*) >= 5
        AND count(*) FILTER (ai_related AND extracted_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00') >= 2
        AND coalesce(avg(num_comments / score) FILTER (score > 0) < 5, true)
    FROM upsert_posts
) AND (
    SELECT count(*) >= 5
        AND count(*) FILTER (ai_related AND extracted_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00') >= 2
        AND count(*) FILTER (stars < 0 OR created_at > TIMESTAMPTZ '2024-01-30 23:59:59+00') = 0
    FROM upsert_repos
) AND (
    SELECT count(*) >= 20 AND count(*) FILTER (current_price <= 0 OR abs(price_change_24h) > 1000) = 0
    FROM upsert_coins
) AS gate_passed
FROM upsert_daily
