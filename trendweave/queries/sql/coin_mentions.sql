-- uses: scored_posts
WITH named AS (
    SELECT DISTINCT id, run_date, sentiment_score,
        unnest(regexp_extract_all(lower(title), '\$([a-z0-9]+)', 1)) AS symbol
    FROM scored_posts
)
SELECT coin.id AS coin_id, coin.run_date, count(*) AS post_count, avg(sentiment_score) AS avg_sentiment,
    coin.price_change_24h, next_day.price_change_24h AS next_day_change
FROM named
JOIN crypto_data AS coin ON coin.run_date = named.run_date AND lower(coin.symbol) = named.symbol
LEFT JOIN crypto_data AS next_day ON next_day.id = coin.id AND next_day.run_date = coin.run_date + 1
GROUP BY ALL
