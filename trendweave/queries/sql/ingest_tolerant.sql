-- uses: judged_responses, landings
SELECT feed, timezone('UTC', fetched_at)::DATE AS run_date, count(*) AS responses,
    count(*) FILTER (times > 1) AS landed_again,
    count(*) FILTER (status = 'unparsable') AS unparsable,
    count(*) FILTER (status = 'no_list') AS no_list,
    count(*) FILTER (status = 'missing_key') AS missing_key,
    100 * (unparsable + no_list + missing_key) / responses AS rejected_percentage,
    sum(if(status = 'accepted', len(records), 0))::BIGINT AS accepted_records
FROM judged_responses JOIN landings USING (feed, request_seq) GROUP BY feed, run_date
