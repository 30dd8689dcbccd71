-- uses: flagged_repos
SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars, sum(stars)::BIGINT AS total_stars
FROM flagged_repos WHERE ai_related AND language IS NOT NULL
GROUP BY ALL ORDER BY repo_count DESC, language
