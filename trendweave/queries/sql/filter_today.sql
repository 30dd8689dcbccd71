-- uses: all_snapshots
SELECT table_name, id, run_date, extracted_at, ai_related FROM all_snapshots
WHERE timezone('UTC', extracted_at)::DATE = DATE '2024-01-30'
