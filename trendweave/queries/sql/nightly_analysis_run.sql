-- uses: daily_counts, scored_posts
WITH nights AS (SELECT DATE '2023-12-01' + night::INT AS report_date FROM range(61) AS numbers(night)),
correlations AS (
    SELECT report_date, count(analysis_date) AS data_points,
        [round(nullif(r, 'NaN'), 9) FOR r IN [corr(posts, repos), corr(posts, coins), corr(repos, coins)]] AS pairs
    FROM nights LEFT JOIN daily_counts ON analysis_date BETWEEN report_date - 30 AND report_date GROUP BY report_date
), days AS (
    SELECT timezone('UTC', extracted_at)::DATE AS day, avg(sentiment_score) AS mood FROM scored_posts GROUP BY day
), moods AS (
    SELECT report_date, count(day) AS data_points,
        round(avg(mood), 9) AS level, round(regr_slope(mood, step), 9) AS slope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY day) AS step
        FROM nights LEFT JOIN days ON day BETWEEN report_date - 7 AND report_date
    ) GROUP BY report_date
), labelled AS (
    SELECT report_date, 'correlation' AS report_name, data_points >= 3 AS enough, data_points, [
        CASE WHEN pairs[1] > 0.5 THEN 'strong_positive' WHEN pairs[1] < -0.5 THEN 'strong_negative' END,
        if(pairs[2] > 0.3, 'moderate_social_market', NULL), if(pairs[3] > 0.4, 'moderate_dev_market', NULL)
    ] AS earned FROM correlations
    UNION ALL
    SELECT report_date, 'sentiment', data_points >= 2, data_points, [
        CASE WHEN level > 0.1 THEN 'positive' WHEN level < -0.1 THEN 'negative' ELSE 'neutral' END,
        CASE WHEN slope > 0.01 THEN 'improving' WHEN slope < -0.01 THEN 'declining' END,
        if(level > 0.2 AND slope > 0, 'momentum', NULL)
    ] FROM moods
)
SELECT report_date, report_name, if(enough, 'ok', 'Insufficient data') AS status, data_points,
    if(enough, coalesce(nullif([label FOR label IN earned IF label IS NOT NULL], []), ['weak']), NULL) AS insights
FROM labelled
