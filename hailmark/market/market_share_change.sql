-- Builds on: market_share
WITH dated AS (
    SELECT *, strptime(year_month, '%Y%m') AS month_start
    FROM market_share
    WHERE company IS NOT NULL AND year_month IS NOT NULL
)
SELECT m.company, m.year_month, m.trips, m.share_pct,
    p.trips AS prev_trips, y.trips AS year_ago_trips,
    m.share_pct - p.share_pct AS share_var_pp, m.share_pct - y.share_pct AS year_share_var_pp
FROM dated m
LEFT JOIN dated p ON p.company = m.company AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN dated y ON y.company = m.company AND y.month_start + INTERVAL 1 YEAR = m.month_start
