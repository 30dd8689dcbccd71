-- uses: landed_posts, text_scores
SELECT * EXCLUDE (ai_related), ai_related FROM landed_posts JOIN text_scores USING (text)
