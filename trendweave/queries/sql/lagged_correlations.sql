-- uses: daily_counts
WITH counts AS (UNPIVOT daily_counts ON posts, repos, coins INTO NAME feed VALUE flagged),
shifts AS (
    SELECT *, unnest(range(-7, 8))::INT AS lag_days
    FROM (VALUES ('posts', 'repos'), ('posts', 'coins'), ('repos', 'coins')) AS pairs (leader, follower)
)
SELECT leader || '_' || follower AS pair, lag_days, count(y.flagged) AS data_points,
    if(data_points >= 3, nullif(corr(x.flagged, y.flagged), 'NaN'), NULL) AS correlation
FROM shifts
LEFT JOIN counts AS x ON x.feed = leader
LEFT JOIN counts AS y ON y.feed = follower AND y.analysis_date = x.analysis_date + lag_days
GROUP BY pair, lag_days
