-- Builds on: decoded_trips
WITH ranked AS (
    SELECT year_month, month_start, pu_id, count(*) AS trips,
        round(count(*) / sum(count(*)) OVER (PARTITION BY year_month) * 100, 2) AS share_pct,
        dense_rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC)::INTEGER AS rank
    FROM decoded_trips
    WHERE source_year IS NOT NULL
    GROUP BY year_month, month_start, pu_id
)
SELECT r.* EXCLUDE (month_start), p.share_pct AS prev_share_pct, p.rank AS prev_rank,
    r.share_pct - p.share_pct AS share_var_pp, p.rank - r.rank AS rank_var
FROM ranked r
LEFT JOIN ranked p ON p.pu_id = r.pu_id AND p.month_start + INTERVAL 1 MONTH = r.month_start
