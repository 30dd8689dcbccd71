-- uses: all_snapshots
SELECT run_date AS analysis_date,
    count(*) FILTER (ai_related AND feed = 'posts') AS posts,
    count(*) FILTER (ai_related AND feed = 'repos') AS repos,
    count(*) FILTER (ai_related AND feed = 'coins') AS coins
FROM all_snapshots GROUP BY run_date
