-- uses: merged_snapshots
SELECT table_name, id, run_date, coalesce(score, stars, market_cap) AS measure, sentiment_score, ai_related
FROM merged_snapshots
