-- uses: flagged_repos, last_landed_repos
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY id, run_date ORDER BY request_seq NULLS FIRST) AS turn,
        count(*) OVER (PARTITION BY id, run_date) AS turns
    FROM (SELECT * FROM flagged_repos UNION ALL BY NAME SELECT * FROM last_landed_repos)
)
SELECT id, run_date, old.name, old.full_name, old.description, new.stars, new.forks, new.watchers, old.language,
    old.created_at, new.updated_at, new.size_kb, new.open_issues, old.extracted_at, new.ai_related, new.topics
FROM seen AS old JOIN seen AS new USING (id, run_date)
WHERE old.turn = 1 AND new.turn = new.turns
