-- uses: flagged_coins, landed_coins
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY id, run_date ORDER BY request_seq NULLS FIRST, pos) AS turn,
        count(*) OVER (PARTITION BY id, run_date) AS turns
    FROM (SELECT * FROM flagged_coins UNION ALL BY NAME SELECT * FROM landed_coins)
)
SELECT id, run_date, old.symbol, old.name, new.current_price, new.market_cap, new.market_cap_rank, new.volume_24h,
    new.price_change_24h, new.price_change_7d, new.last_updated, old.extracted_at, new.ai_related
FROM seen AS old JOIN seen AS new USING (id, run_date)
WHERE old.turn = 1 AND new.turn = new.turns
