-- uses: upsert_posts
SELECT * FROM upsert_posts
