-- uses: flagged_coins
WITH quotes AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS day_number FROM flagged_coins
    QUALIFY market_cap > 0 AND current_price > 0
), days AS (
    SELECT today.ai_related, today.run_date, count(*) AS coin_count, sum(today.market_cap)::DOUBLE AS market_cap,
        100 * (weighted_avg(today.current_price::DOUBLE / earlier.current_price::DOUBLE, earlier.market_cap::DOUBLE) - 1)
            AS change_percentage
    FROM quotes AS today
    LEFT JOIN quotes AS earlier ON earlier.id = today.id AND earlier.day_number = today.day_number - 1
        AND today.current_price::DOUBLE / earlier.current_price::DOUBLE BETWEEN 1 / 11 AND 11
    GROUP BY ALL
)
SELECT *, 100 * exp(sum(ln(1 + coalesce(change_percentage, 0) / 100)) OVER (PARTITION BY ai_related ORDER BY run_date))
    AS level
FROM days
