-- uses: extract_coins
SELECT request_seq, pos, rule, id, run_date, current_price, price_change_24h, (
    SELECT arg_max(stored.current_price, stored.run_date) FROM crypto_data AS stored
    WHERE stored.id = quote.id AND stored.run_date < quote.run_date AND stored.current_price > 0
) AS stored_price
FROM (
    SELECT *, 'prices_positive' AS rule FROM extract_coins WHERE current_price <= 0
    UNION ALL SELECT *, 'reasonable_price_changes' FROM extract_coins WHERE abs(price_change_24h) > 1000
) AS quote
