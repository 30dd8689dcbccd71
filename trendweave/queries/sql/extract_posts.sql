-- uses: scored_landed_posts
SELECT * EXCLUDE (extracted_at, text) FROM scored_landed_posts
