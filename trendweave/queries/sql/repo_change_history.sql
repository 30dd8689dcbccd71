-- uses: flagged_repos
WITH marked AS (
    SELECT *, [name, description, language]
        IS DISTINCT FROM lag([name, description, language]) OVER (PARTITION BY id ORDER BY run_date) AS changed
    FROM flagged_repos
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY run_date)::INT AS version FROM marked
)
SELECT id, version, min(run_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS snapshot_count, name, description, language, ai_related
FROM numbered GROUP BY id, version, name, description, language, ai_related
