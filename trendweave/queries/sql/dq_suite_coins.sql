-- uses: snapshot_suite_results
SELECT * EXCLUDE (table_name) FROM snapshot_suite_results WHERE table_name = 'crypto_data'
