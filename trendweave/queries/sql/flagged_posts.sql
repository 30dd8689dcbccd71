-- uses: keyword_patterns
SELECT *, regexp_matches(text, (SELECT pattern FROM keyword_patterns WHERE feed = 'posts')) AS ai_related
FROM (SELECT *, lower(concat(title, ' ', selftext)) AS text FROM reddit_posts)
