-- uses: flagged_posts
SELECT id, run_date, ai_related FROM flagged_posts
