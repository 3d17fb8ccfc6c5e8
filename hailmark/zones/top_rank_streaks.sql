-- Builds on: popular_location
WITH leaders AS (
    SELECT *,
        count(*) FILTER (coalesce(prev_rank > 10, true))
            OVER (PARTITION BY pu_id ORDER BY year_month) AS streak
    FROM popular_location
    WHERE rank <= 10 AND pu_id IS NOT NULL AND year_month IS NOT NULL
)
SELECT pu_id, min(year_month) AS first_month, max(year_month) AS last_month,
    count(*)::INTEGER AS months, min(rank) AS best_rank, max(rank) AS worst_rank
FROM leaders
GROUP BY pu_id, streak
