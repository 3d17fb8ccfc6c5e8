WITH counts AS (
    SELECT date_trunc('week', dropoff_datetime)::DATE AS week_start, dolocationid AS do_id,
        count(*) AS trips
    FROM trips
    WHERE dropoff_datetime IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, round(trips / sum(trips) OVER (PARTITION BY week_start) * 100, 2) AS share_pct,
        dense_rank() OVER (PARTITION BY week_start ORDER BY trips DESC)::INTEGER AS rank
    FROM counts
)
SELECT w.*, w.share_pct - p.share_pct AS share_var_pp, p.rank - w.rank AS rank_var
FROM ranked w
LEFT JOIN ranked p ON p.do_id = w.do_id AND p.week_start + 7 = w.week_start
