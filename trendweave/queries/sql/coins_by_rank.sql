-- uses: flagged_coins
SELECT id, run_date, name, symbol, current_price, price_change_24h, market_cap_rank
FROM flagged_coins WHERE ai_related ORDER BY market_cap_rank NULLS LAST, id, run_date
