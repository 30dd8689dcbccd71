-- uses: flagged_coins
WITH steps AS (
    SELECT id, run_date, ai_related, current_price::DOUBLE AS price,
        lag(price) OVER by_date AS previous, max(price) OVER by_date AS peak
    FROM flagged_coins WHERE current_price > 0 AND run_date BETWEEN '2023-12-31' AND '2024-01-30'
    WINDOW by_date AS (PARTITION BY id ORDER BY run_date)
)
SELECT id, arg_max(ai_related, run_date) AS ai_related, count(*) AS days,
    arg_max(price, run_date) / arg_min(price, run_date) - 1 AS total_return,
    stddev_samp(ln(price / previous)) AS volatility, max(1 - price / peak) AS max_drawdown
FROM steps GROUP BY id HAVING days >= 2
