-- uses: scored_posts, flagged_repos, flagged_coins
SELECT 'Reddit AI Activity' AS metric, count(*) AS count,
    round(avg(sentiment_score)::DECIMAL(30, 12), 3)::DOUBLE AS avg_value
FROM scored_posts WHERE ai_related AND timezone('UTC', extracted_at)::DATE = '2024-01-30'
UNION ALL
SELECT 'GitHub AI Repos', count(*), round(avg(stars))
FROM flagged_repos WHERE ai_related AND timezone('UTC', extracted_at)::DATE = '2024-01-30'
UNION ALL
SELECT 'Crypto AI Projects', count(*), round(avg(current_price)::DECIMAL(30, 12), 2)::DOUBLE
FROM flagged_coins WHERE ai_related AND timezone('UTC', extracted_at)::DATE = '2024-01-30'
