-- uses: all_snapshots
SELECT feed, count(*) AS days, avg(flagged) AS avg_flagged,
    if(days >= 3, regr_slope(flagged, run_date - DATE '2024-01-30'), NULL) AS trend_per_day
FROM (
    SELECT feed, run_date, count(*) FILTER (ai_related) AS flagged FROM all_snapshots
    WHERE run_date BETWEEN '2023-12-31' AND '2024-01-30' GROUP BY ALL
) GROUP BY feed
