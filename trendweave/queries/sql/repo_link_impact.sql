WITH links AS (
    SELECT id, run_date, string_split(regexp_replace(lower(url), '(?s)[?#].*', ''), '/') AS parts FROM reddit_posts
    QUALIFY run_date = min(run_date) OVER (PARTITION BY id) AND starts_with(lower(url), 'https://code.example/')
), mentions AS (
    SELECT repo.id AS repo_id, links.run_date AS mention_date, count(DISTINCT links.id) AS post_count
    FROM links JOIN github_repos AS repo ON lower(full_name) = parts[4] || '/' || parts[5] GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT arg_max(stars, run_date) FROM github_repos
         WHERE id = repo_id AND stars >= 0 AND run_date <= mention_date) AS stars_before,
        (SELECT arg_max(stars, run_date) FROM github_repos
         WHERE id = repo_id AND stars >= 0 AND run_date - mention_date BETWEEN 1 AND 7) AS stars_after
    FROM mentions
)
SELECT *, stars_after::BIGINT - stars_before AS stars_gained FROM compared
