WITH RECURSIVE clipping (run_date, total, passes, kept) AS (
    SELECT run_date, count(*), 0, list(price_change_24h)
    FROM crypto_data WHERE price_change_24h IS NOT NULL GROUP BY run_date
    UNION ALL
    SELECT run_date, total, passes + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda change: abs(change - centre) <= reach + 1e-9) AS remaining
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS reach FROM clipping)
    ) WHERE len(kept) > 1 AND len(remaining) < len(kept)
)
SELECT run_date, len(kept) AS kept_count, total - len(kept) AS outlier_count, passes AS rounds,
    list_avg(kept) AS kept_mean, list_min(kept) AS kept_min, list_max(kept) AS kept_max
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY run_date)
