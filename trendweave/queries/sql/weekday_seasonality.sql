-- uses: all_snapshots
WITH loaded AS (
    SELECT feed, run_date, count(*) FILTER (ai_related) AS flagged, avg(flagged) OVER (PARTITION BY feed) AS overall
    FROM all_snapshots GROUP BY feed, run_date
)
SELECT feed, isodow(run_date)::INT AS weekday, count(*) AS days, avg(flagged) AS avg_flagged,
    avg(flagged) / nullif(max(overall), 0) AS seasonal_index
FROM loaded GROUP BY ALL
