-- uses: landed_coins
SELECT * EXCLUDE (extracted_at) FROM landed_coins
