-- uses: judged_responses
SELECT feed, request_seq, status, if(status = 'accepted', len(records), 0)::INT AS record_count
FROM judged_responses
