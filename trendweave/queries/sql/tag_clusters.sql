-- uses: latest_repo_tags
WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS repo_count FROM latest_repo_tags),
links AS (
    SELECT one.tag AS here, other.tag AS there FROM sized AS one JOIN sized AS other USING (id)
    GROUP BY here, there, one.repo_count, other.repo_count
    HAVING 4 * count(*) >= one.repo_count + other.repo_count - count(*)
), reach (tag, repo_count, reached) AS (
    SELECT tag, repo_count, tag FROM sized
    UNION SELECT tag, repo_count, there FROM reach JOIN links ON here = reached
)
SELECT tag, repo_count, min(reached) AS family, count(*) AS family_size FROM reach GROUP BY ALL
