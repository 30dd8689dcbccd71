-- Each different landed response with its records and its status.
WITH landed AS (
    SELECT DISTINCT 'posts' AS feed, *, '$.data.children' AS list_path, '$.data' AS record_path,
        ['id', 'title', 'subreddit', 'score', 'num_comments', 'created_utc'] AS required
    FROM post_payloads
    UNION ALL
    SELECT DISTINCT 'repos', *, '$.items', '$',
        ['id', 'name', 'full_name', 'stargazers_count', 'forks_count', 'watchers_count', 'size',
         'open_issues_count', 'created_at', 'updated_at']
    FROM repo_payloads
    UNION ALL
    SELECT DISTINCT 'coins', *, '$', '$',
        ['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'last_updated']
    FROM coin_payloads
), parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS document, json_extract(document, list_path) AS list,
        list_transform(json_extract(list, '$[*]'), lambda item: json_extract(item, record_path)) AS records
    FROM landed
)
SELECT feed, request_seq, fetched_at, records,
    CASE WHEN document IS NULL THEN 'unparsable'
         WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
         WHEN len(list_filter(records, lambda item: list_has_all(json_keys(item), required))) < len(records)
             THEN 'missing_key'
         ELSE 'accepted' END AS status
FROM parsed
