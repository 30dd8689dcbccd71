-- uses: flagged_coins
SELECT id, run_date, ai_related FROM flagged_coins
