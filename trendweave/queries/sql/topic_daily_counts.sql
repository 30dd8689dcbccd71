-- uses: all_snapshots
WITH matched AS (
    SELECT DISTINCT topic, feed, id, run_date
    FROM all_snapshots JOIN topic_keywords USING (feed) WHERE contains(text, lower(keyword))
), topic_days AS (
    SELECT topic, unnest((SELECT list(DISTINCT run_date) FROM all_snapshots)) AS run_date
    FROM (SELECT DISTINCT topic FROM topic_keywords)
)
SELECT topic, run_date AS analysis_date, count(*) FILTER (feed = 'posts') AS post_count,
    count(*) FILTER (feed = 'repos') AS repo_count, count(*) FILTER (feed = 'coins') AS coin_count
FROM topic_days LEFT JOIN matched USING (topic, run_date) GROUP BY ALL
