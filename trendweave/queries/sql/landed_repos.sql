-- uses: landed_records, keyword_patterns
SELECT *, regexp_matches(lower(concat(name, ' ', description)),
    (SELECT pattern FROM keyword_patterns WHERE feed = 'repos')) AS ai_related
FROM (
    SELECT request_seq, pos, run_date, extracted_at, TRY_CAST(item ->> 'id' AS BIGINT) AS id,
        item ->> 'name' AS name, item ->> 'full_name' AS full_name,
        if(json_exists(item, 'description'), item ->> 'description', '') AS description,
        TRY_CAST(item ->> 'stargazers_count' AS INT) AS stars,
        TRY_CAST(item ->> 'forks_count' AS INT) AS forks,
        TRY_CAST(item ->> 'watchers_count' AS INT) AS watchers,
        if(json_exists(item, 'language'), item ->> 'language', '') AS language,
        TRY_CAST(item ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
        TRY_CAST(item ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
        TRY_CAST(item ->> 'size' AS INT) AS size_kb,
        TRY_CAST(item ->> 'open_issues_count' AS INT) AS open_issues,
        if(json_exists(item, 'topics'), from_json(item ->> 'topics', '["VARCHAR"]'), []) AS topics
    FROM landed_records WHERE feed = 'repos'
) WHERE id IS NOT NULL
