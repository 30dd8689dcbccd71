-- uses: all_snapshots, keyword_patterns, scored_posts, flagged_repos, flagged_coins
WITH tokens AS (
    SELECT text, kind, weight, lag(kind) OVER in_order AS kind_1, lag(weight) OVER in_order AS weight_1,
        lag(kind, 2) OVER in_order AS kind_2
    FROM (
        SELECT md5(text) AS text, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT text, regexp_extract_all(text, '[a-z'']+') AS words FROM scored_posts)
    ) LEFT JOIN (FROM sentiment_lexicon WHERE word NOT IN ('new', 'open', 'small')) USING (word)
    WINDOW in_order AS (PARTITION BY text ORDER BY place)
), scores AS (
    SELECT text AS digest, avg(greatest(-1, least(1,
        weight * if(kind_1 = 'intensifier', weight_1, 1)
            * if(kind_1 = 'negation' OR (kind_1 = 'intensifier' AND kind_2 = 'negation'), -0.5, 1)
    ))) AS new_score
    FROM tokens WHERE kind = 'polarity' GROUP BY text
), measures AS (
    SELECT 'posts' AS feed, id, run_date, coalesce(new_score, 0) AS measure, measure - sentiment_score AS shift
    FROM scored_posts LEFT JOIN scores ON digest = md5(text)
    UNION ALL SELECT 'repos', id::VARCHAR, run_date, stars, 0 FROM flagged_repos
    UNION ALL SELECT 'coins', id, run_date, price_change_24h, 0 FROM flagged_coins
), reflagged AS (
    SELECT *, regexp_matches(text, '(^|[^a-z0-9])(' || pattern || ')($|[^a-z0-9])') AS flag
    FROM all_snapshots JOIN keyword_patterns USING (feed) JOIN measures USING (feed, id, run_date)
), days AS (
    SELECT run_date AS analysis_date,
        count(*) FILTER (flag AND feed = 'posts') AS posts,
        count(*) FILTER (flag AND feed = 'repos') AS repos,
        count(*) FILTER (flag AND feed = 'coins') AS coins,
        avg(measure) FILTER (flag AND feed = 'posts') AS avg_reddit_sentiment,
        avg(measure) FILTER (flag AND feed = 'repos') AS avg_github_stars,
        avg(measure) FILTER (flag AND feed = 'coins') AS avg_crypto_price_change,
        count(*) FILTER (flag <> ai_related) AS flags_changed, count(*) FILTER (abs(shift) > 1e-9) AS scores_changed
    FROM reflagged GROUP BY run_date
), correlated AS (
    SELECT *, if(count(*) OVER recent >= 3, list_transform(
        [corr(posts, repos) OVER recent, corr(posts, coins) OVER recent, corr(repos, coins) OVER recent],
        lambda r: round(nullif(r, 'NaN'), 4)::DECIMAL(5, 4)
    ), NULL) AS pairs
    FROM days WINDOW recent AS (ORDER BY analysis_date RANGE INTERVAL 30 DAYS PRECEDING)
)
SELECT analysis_date,
    posts AS reddit_ai_posts_count, repos AS github_ai_repos_count, coins AS crypto_ai_projects_count,
    pairs[1] AS reddit_github_correlation, pairs[2] AS reddit_crypto_correlation, pairs[3] AS github_crypto_correlation,
    avg_reddit_sentiment, avg_github_stars, avg_crypto_price_change, flags_changed, scores_changed
FROM correlated
