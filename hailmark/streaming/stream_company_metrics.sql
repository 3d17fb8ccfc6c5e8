-- Builds on: market_share, avg_wait_by_month
SELECT s.*, w.wait_min
FROM market_share s
LEFT JOIN avg_wait_by_month w
    ON w.company IS NOT DISTINCT FROM s.company AND w.year_month = s.year_month
