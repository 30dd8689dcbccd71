-- uses: last_landed_records, keyword_patterns
WITH texts AS (
    SELECT *,
        CASE table_name WHEN 'reddit_posts' THEN 'posts' WHEN 'github_repos' THEN 'repos' ELSE 'coins' END AS feed,
        lower(CASE feed WHEN 'posts' THEN concat(title, ' ', selftext) WHEN 'repos' THEN concat(name, ' ', description)
            ELSE concat(name, ' ', id) END) AS text
    FROM last_landed_records
), reflagged AS (
    SELECT *, regexp_matches(text, '(^|[^a-z0-9])(' || pattern || ')($|[^a-z0-9])') AS flag
    FROM texts JOIN keyword_patterns USING (feed)
)
SELECT run_date AS analysis_date,
    count(*) FILTER (flag AND feed = 'posts') AS reddit_ai_posts_count,
    count(*) FILTER (flag AND feed = 'repos') AS github_ai_repos_count,
    count(*) FILTER (flag AND feed = 'coins') AS crypto_ai_projects_count,
    avg(sentiment_score) FILTER (flag) AS avg_reddit_sentiment,
    avg(stars) FILTER (flag) AS avg_github_stars,
    avg(price_change_24h) FILTER (flag) AS avg_crypto_price_change
FROM reflagged GROUP BY run_date
