-- uses: latest_repos, latest_repo_tags
WITH RECURSIVE spread (step, id, ai_related, score) AS (
    SELECT 0, id, ai_related, ai_related::DOUBLE FROM latest_repos
    UNION ALL
    SELECT step + 1, id, ai_related,
        (ai_related::DOUBLE + coalesce(avg(tag_value) FILTER (tag IS NOT NULL), ai_related::DOUBLE)) / 2
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY tag) AS tag_value
        FROM spread LEFT JOIN latest_repo_tags USING (id) WHERE step < 10
    ) GROUP BY step, id, ai_related
)
SELECT id, ai_related, score AS relevance FROM spread WHERE step = 10
