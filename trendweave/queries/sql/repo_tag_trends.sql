-- uses: flagged_repos
WITH week_ends AS (
    SELECT *, date_trunc('week', run_date)::DATE AS week FROM flagged_repos
    QUALIFY run_date = max(run_date) OVER (PARTITION BY id, week)
), counted AS (
    SELECT week, tag, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars
    FROM (SELECT DISTINCT id, week, stars, lower(unnest(topics)) AS tag FROM week_ends WHERE ai_related)
    WHERE tag <> '' GROUP BY ALL
)
SELECT this.*, this.repo_count - coalesce(previous.repo_count, 0) AS repo_change
FROM counted AS this LEFT JOIN counted AS previous ON previous.tag = this.tag AND previous.week = this.week - 7
