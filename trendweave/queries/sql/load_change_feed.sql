-- uses: upsert_posts, upsert_repos, upsert_coins
WITH compared AS (
    SELECT 'reddit_posts' AS table_name, id, run_date, old.id IS NULL AS is_new, [
        if(new.score IS DISTINCT FROM old.score, 'score', NULL),
        if(new.num_comments IS DISTINCT FROM old.num_comments, 'num_comments', NULL),
        if(new.sentiment_score IS DISTINCT FROM old.sentiment_score, 'sentiment_score', NULL),
        if(new.ai_related IS DISTINCT FROM old.ai_related, 'ai_related', NULL)
    ] AS names
    FROM upsert_posts AS new LEFT JOIN scored_posts AS old USING (id, run_date)
    UNION ALL SELECT 'github_repos', id::VARCHAR, run_date, old.id IS NULL, [
        if(new.stars IS DISTINCT FROM old.stars, 'stars', NULL),
        if(new.forks IS DISTINCT FROM old.forks, 'forks', NULL),
        if(new.watchers IS DISTINCT FROM old.watchers, 'watchers', NULL),
        if(new.updated_at IS DISTINCT FROM old.updated_at, 'updated_at', NULL),
        if(new.size_kb IS DISTINCT FROM old.size_kb, 'size_kb', NULL),
        if(new.open_issues IS DISTINCT FROM old.open_issues, 'open_issues', NULL),
        if(new.ai_related IS DISTINCT FROM old.ai_related, 'ai_related', NULL),
        if(new.topics IS DISTINCT FROM old.topics, 'topics', NULL)
    ]
    FROM upsert_repos AS new LEFT JOIN flagged_repos AS old USING (id, run_date)
    UNION ALL SELECT 'crypto_data', id, run_date, old.id IS NULL, [
        if(new.current_price IS DISTINCT FROM old.current_price, 'current_price', NULL),
        if(new.market_cap IS DISTINCT FROM old.market_cap, 'market_cap', NULL),
        if(new.market_cap_rank IS DISTINCT FROM old.market_cap_rank, 'market_cap_rank', NULL),
        if(new.volume_24h IS DISTINCT FROM old.volume_24h, 'volume_24h', NULL),
        if(new.price_change_24h IS DISTINCT FROM old.price_change_24h, 'price_change_24h', NULL),
        if(new.price_change_7d IS DISTINCT FROM old.price_change_7d, 'price_change_7d', NULL),
        if(new.last_updated IS DISTINCT FROM old.last_updated, 'last_updated', NULL),
        if(new.ai_related IS DISTINCT FROM old.ai_related, 'ai_related', NULL)
    ]
    FROM upsert_coins AS new LEFT JOIN flagged_coins AS old USING (id, run_date)
)
SELECT table_name, id, run_date, if(is_new, 'inserted', 'updated') AS change,
    list_sort(list_filter(names, lambda name: name IS NOT NULL AND NOT is_new)) AS changed_columns
FROM compared WHERE is_new OR len(changed_columns) > 0
