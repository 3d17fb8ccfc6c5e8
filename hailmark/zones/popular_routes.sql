-- Builds on: decoded_trips
WITH ranked AS (
    SELECT year_month, month_start, pu_id, do_id, count(*) AS trips,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share_pct,
        dense_rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC)::INTEGER AS rank
    FROM decoded_trips
    WHERE year_month IS NOT NULL AND pu_id IS NOT NULL AND do_id IS NOT NULL
    GROUP BY year_month, month_start, pu_id, do_id
)
SELECT r.* EXCLUDE (month_start),
    p.trips AS prev_trips, p.rank AS prev_rank, p.rank - r.rank AS rank_var
FROM ranked r
LEFT JOIN ranked p
    ON p.pu_id = r.pu_id AND p.do_id = r.do_id AND p.month_start + INTERVAL 1 MONTH = r.month_start
