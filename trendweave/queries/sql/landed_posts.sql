-- uses: landed_records, keyword_patterns
SELECT *, regexp_matches(text, (SELECT pattern FROM keyword_patterns WHERE feed = 'posts')) AS ai_related
FROM (
    SELECT request_seq, pos, run_date, extracted_at, item ->> 'id' AS id, item ->> 'title' AS title,
        if(json_exists(item, 'selftext'), item ->> 'selftext', '') AS selftext,
        TRY_CAST(item ->> 'score' AS INT) AS score,
        TRY_CAST(item ->> 'num_comments' AS INT) AS num_comments,
        to_timestamp(TRY_CAST(item ->> 'created_utc' AS DOUBLE)) AS created_utc,
        item ->> 'subreddit' AS subreddit,
        if(json_exists(item, 'author'), item ->> 'author', '[deleted]') AS author,
        if(json_exists(item, 'url'), item ->> 'url', '') AS url,
        lower(concat(title, ' ', selftext)) AS text
    FROM landed_records WHERE feed = 'posts'
)
