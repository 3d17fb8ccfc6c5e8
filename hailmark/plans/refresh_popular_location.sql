-- Builds on: decoded_trips, trips_after_updates
WITH touched AS (
    SELECT month_start FROM trips_after_updates WHERE delivered_at IS NOT NULL
    UNION
    SELECT month_start FROM decoded_trips WHERE file_name IN (SELECT file_name FROM trip_updates)
), ranked AS (
    SELECT year_month, month_start, pu_id, count(*) AS trips,
        dense_rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC)::INTEGER AS rank
    FROM trips_after_updates
    GROUP BY year_month, month_start, pu_id
)
SELECT r.* EXCLUDE (month_start), p.rank AS prev_rank, p.rank - r.rank AS rank_var,
    EXISTS (
        FROM touched t
        WHERE t.month_start IS NOT DISTINCT FROM r.month_start
            OR t.month_start + INTERVAL 1 MONTH = r.month_start
    ) AS refreshed
FROM ranked r
LEFT JOIN ranked p ON p.pu_id = r.pu_id AND p.month_start + INTERVAL 1 MONTH = r.month_start
