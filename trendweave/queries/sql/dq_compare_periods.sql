WITH days AS (
    SELECT run_date, lag(run_date) OVER by_date AS previous_date, list(id) AS ids, lag(ids) OVER by_date AS earlier
    FROM reddit_posts GROUP BY run_date WINDOW by_date AS (ORDER BY run_date)
)
SELECT run_date, previous_date, len(ids) AS source_count, len(earlier) AS target_count,
    100 * abs(source_count - target_count) / target_count AS difference_percentage,
    if(difference_percentage > 75, 'WARNING', 'PASS') AS status,
    len(list_filter(ids, lambda id: NOT list_contains(earlier, id))) AS new_ids,
    len(list_filter(earlier, lambda id: NOT list_contains(ids, id))) AS dropped_ids
FROM days WHERE previous_date IS NOT NULL
