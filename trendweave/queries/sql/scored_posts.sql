-- uses: flagged_posts, text_scores
SELECT * FROM flagged_posts JOIN text_scores USING (text)
