-- The sentiment of every different text of a stored or landed post.
-- uses: flagged_posts, landed_posts
WITH texts AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_id, regexp_extract_all(text, '[a-z'']+') AS words
    FROM (SELECT text FROM flagged_posts UNION SELECT text FROM landed_posts)
), tokens AS (
    SELECT text_id, kind, weight,
        lag(kind) OVER in_order AS kind_1, lag(weight) OVER in_order AS weight_1,
        lag(kind, 2) OVER in_order AS kind_2
    FROM (SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    LEFT JOIN sentiment_lexicon USING (word)
    WINDOW in_order AS (PARTITION BY text_id ORDER BY place)
), means AS (
    SELECT text_id, avg(greatest(-1, least(1,
        weight * if(kind_1 = 'intensifier', weight_1, 1)
            * if(kind_1 = 'negation' OR (kind_1 = 'intensifier' AND kind_2 = 'negation'), -0.5, 1)
    ))) AS score
    FROM tokens WHERE kind = 'polarity' GROUP BY text_id
)
SELECT text, coalesce(score, 0) AS sentiment_score FROM texts LEFT JOIN means USING (text_id)
