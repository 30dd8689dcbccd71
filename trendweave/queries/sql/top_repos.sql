-- uses: flagged_repos
SELECT row_number() OVER (ORDER BY stars DESC NULLS FIRST, id, run_date)::INT AS position,
    id, run_date, name, stars, language, left(description, 60) AS description_preview
FROM flagged_repos WHERE ai_related QUALIFY position <= 5
