-- uses: judged_responses
SELECT * FROM (
    SELECT feed, request_seq, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS item,
        fetched_at AS extracted_at, timezone('UTC', fetched_at)::DATE AS run_date
    FROM judged_responses WHERE status = 'accepted'
) WHERE (item ->> 'id') IS NOT NULL
