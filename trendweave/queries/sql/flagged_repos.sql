-- uses: keyword_patterns
SELECT *, regexp_matches(text, (SELECT pattern FROM keyword_patterns WHERE feed = 'repos')) AS ai_related
FROM (SELECT *, lower(concat(name, ' ', description)) AS text FROM github_repos)
