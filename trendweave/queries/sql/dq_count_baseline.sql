SELECT count(*) AS source_count, 50::BIGINT AS baseline_count, count(*) < 50 AS below_baseline FROM reddit_posts
