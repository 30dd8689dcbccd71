-- uses: flagged_repos
WITH recent AS (
    SELECT *, min(run_date) OVER (PARTITION BY id) AS first_date, max(run_date) OVER (PARTITION BY id) AS last_date,
        stars::BIGINT - first(stars) OVER (PARTITION BY id ORDER BY run_date) AS stars_gained
    FROM flagged_repos WHERE stars >= 0 AND run_date BETWEEN '2023-12-31' AND '2024-01-30'
)
SELECT id, full_name, first_date, last_date, stars, stars_gained,
    stars_gained / (last_date - first_date) AS stars_per_day,
    rank() OVER (ORDER BY stars_per_day DESC) AS growth_rank
FROM recent WHERE run_date = last_date AND first_date < last_date AND ai_related
