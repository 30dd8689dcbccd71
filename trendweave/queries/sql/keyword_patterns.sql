-- uses: builtin_keywords
SELECT feed, string_agg(keyword, '|') AS pattern FROM builtin_keywords GROUP BY feed
