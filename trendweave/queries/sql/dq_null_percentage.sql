-- uses: null_shares
SELECT table_name, check_name, if(share <= 10, 'PASS', 'WARNING') AS status, share AS metric_value,
    10::DOUBLE AS threshold
FROM null_shares
