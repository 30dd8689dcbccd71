-- uses: flagged_posts
WITH posts AS (
    SELECT id, title, run_date >= '2024-01-23' AS recent FROM flagged_posts
    QUALIFY run_date = min(run_date) OVER (PARTITION BY id) AND ai_related AND run_date <= '2024-01-30'
), terms AS (
    SELECT DISTINCT id, recent, unnest(regexp_extract_all(lower(title), '[a-z]+')) AS term FROM posts
), counted AS (
    SELECT term, count(*) FILTER (recent) AS recent_posts, count(*) FILTER (NOT recent) AS baseline_posts
    FROM terms WHERE length(term) >= 3 GROUP BY term
)
SELECT *, ((recent_posts + 1) / (SELECT count(*) + 1 FROM posts WHERE recent))
    / ((baseline_posts + 1) / (SELECT count(*) + 1 FROM posts WHERE NOT recent)) AS lift
FROM counted WHERE recent_posts >= 3
