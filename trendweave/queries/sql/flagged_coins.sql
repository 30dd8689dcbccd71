-- uses: keyword_patterns
SELECT *, regexp_matches(text, (SELECT pattern FROM keyword_patterns WHERE feed = 'coins')) AS ai_related
FROM (SELECT *, lower(concat(name, ' ', id)) AS text FROM crypto_data)
