-- uses: flagged_posts
WITH latest AS (
    SELECT * FROM flagged_posts WHERE run_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-30'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
), links AS (
    SELECT *, if(lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%',
        nullif(regexp_split_to_array(lower(url), '[/?#:]')[4], ''), NULL) AS host
    FROM latest WHERE ai_related
)
SELECT host, count(*) AS post_count, (coalesce(sum(score), 0) + coalesce(sum(num_comments), 0))::BIGINT AS engagement,
    (SELECT if(count(*) = count(host), 'PASS', 'FAIL') FROM links) AS rule_status,
    (SELECT if(count(host) > 0, 'PASS', 'FAIL') FROM links) AS check_status
FROM links GROUP BY host
