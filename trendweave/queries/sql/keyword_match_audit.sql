-- uses: all_snapshots, builtin_keywords, keyword_patterns
SELECT feed, keyword,
    count(*) FILTER (regexp_matches(text, pattern)) AS substring_rows,
    count(*) FILTER (regexp_matches(text, '(^|[^a-z0-9])(' || pattern || ')($|[^a-z0-9])')) AS whole_word_rows
FROM (
    SELECT feed, keyword, keyword AS pattern FROM builtin_keywords
    UNION ALL SELECT feed, '*', pattern FROM keyword_patterns
) LEFT JOIN all_snapshots USING (feed)
GROUP BY feed, keyword
