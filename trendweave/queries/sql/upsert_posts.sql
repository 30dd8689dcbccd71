-- uses: scored_posts, scored_landed_posts
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY id, run_date ORDER BY request_seq NULLS FIRST, pos) AS turn,
        count(*) OVER (PARTITION BY id, run_date) AS turns
    FROM (SELECT * FROM scored_posts UNION ALL BY NAME SELECT * FROM scored_landed_posts)
)
SELECT id, run_date, old.title, old.selftext, new.score, new.num_comments, old.created_utc, old.subreddit,
    old.author, old.url, old.extracted_at, new.sentiment_score, new.ai_related
FROM seen AS old JOIN seen AS new USING (id, run_date)
WHERE old.turn = 1 AND new.turn = new.turns
