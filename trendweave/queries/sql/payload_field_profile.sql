-- uses: judged_responses
WITH items AS (
    SELECT feed, fetched_at::DATE AS run_date, unnest(records) AS item FROM judged_responses
), declared_keys (feed, keys) AS (VALUES
    ('posts', ['id', 'title', 'selftext', 'score', 'num_comments', 'created_utc', 'subreddit', 'author', 'url']),
    ('repos', ['id', 'name', 'full_name', 'description', 'stargazers_count', 'forks_count', 'watchers_count',
        'language', 'created_at', 'updated_at', 'size', 'open_issues_count', 'topics']),
    ('coins', ['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume',
        'price_change_percentage_24h', 'price_change_percentage_7d_in_currency', 'last_updated'])
), members AS (
    SELECT *, unnest(list_distinct(json_keys(item) || keys)) AS json_key
    FROM items JOIN declared_keys USING (feed) WHERE json_type(item) = 'OBJECT'
)
SELECT feed, run_date, json_key,
    CASE WHEN json_type(item, json_key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(replace(json_type(item, json_key), 'VARCHAR', 'string')), 'absent') END AS kind,
    count(*) AS records, list_contains(keys, json_key) AS declared
FROM members GROUP BY ALL
