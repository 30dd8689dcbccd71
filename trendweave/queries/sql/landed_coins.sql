-- uses: landed_records, keyword_patterns
SELECT *, regexp_matches(lower(concat(name, ' ', id)),
    (SELECT pattern FROM keyword_patterns WHERE feed = 'coins')) AS ai_related
FROM (
    SELECT request_seq, pos, run_date, extracted_at,
        item ->> 'id' AS id, item ->> 'symbol' AS symbol, item ->> 'name' AS name,
        TRY_CAST(item ->> 'current_price' AS DECIMAL(20, 8)) AS current_price,
        TRY_CAST(item ->> 'market_cap' AS BIGINT) AS market_cap,
        TRY_CAST(item ->> 'market_cap_rank' AS INT) AS market_cap_rank,
        TRY_CAST(item ->> 'total_volume' AS BIGINT) AS volume_24h,
        TRY_CAST(item ->> 'price_change_percentage_24h' AS DECIMAL(10, 4)) AS price_change_24h,
        TRY_CAST(item ->> 'price_change_percentage_7d_in_currency' AS DECIMAL(10, 4)) AS price_change_7d,
        TRY_CAST(item ->> 'last_updated' AS TIMESTAMPTZ) AS last_updated
    FROM landed_records WHERE feed = 'coins'
)
