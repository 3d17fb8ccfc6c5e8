-- Builds on: popular_location
WITH dated AS (
    SELECT *, strptime(year_month, '%Y%m') AS month_start FROM popular_location
), stayed_up AS (
    SELECT r.year_month, r.pu_id, date_diff('month', r.month_start, l.month_start) AS later,
        row_number() OVER (PARTITION BY r.year_month, r.pu_id ORDER BY l.month_start) AS nth
    FROM dated r
    JOIN dated l ON l.pu_id = r.pu_id AND l.month_start > r.month_start AND l.rank < r.prev_rank
)
SELECT r.year_month, r.pu_id, r.rank, r.prev_rank, n.rank AS next_rank,
    (
        SELECT count(*) FROM stayed_up s
        WHERE s.year_month = r.year_month AND s.pu_id = r.pu_id AND later = nth
    )::INTEGER AS months_held
FROM dated r
LEFT JOIN dated n ON n.pu_id = r.pu_id AND n.month_start = r.month_start + INTERVAL 1 MONTH
WHERE r.rank < r.prev_rank
