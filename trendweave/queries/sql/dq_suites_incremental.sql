-- uses: snapshot_suite_results
SELECT * FROM snapshot_suite_results
