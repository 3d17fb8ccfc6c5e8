-- Builds on: trips_after_updates, stream_company_metrics
WITH merged AS (
    SELECT company, year_month, count(*) AS trips,
        round(count(*) / sum(count(*)) OVER (PARTITION BY year_month) * 100, 2) AS share_pct,
        round(avg(trip_wait_min)) AS wait_min
    FROM trips_after_updates
    GROUP BY company, year_month
)
SELECT coalesce(a.company, b.company) AS company,
    coalesce(a.year_month, b.year_month) AS year_month,
    a.trips, a.share_pct, a.wait_min,
    CASE
        WHEN b.trips IS NULL THEN 'inserted'
        WHEN a.trips IS NULL THEN 'deleted'
        WHEN a.trips <> b.trips OR a.share_pct <> b.share_pct
            OR a.wait_min IS DISTINCT FROM b.wait_min THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged a
FULL JOIN stream_company_metrics b
    ON a.company IS NOT DISTINCT FROM b.company AND a.year_month IS NOT DISTINCT FROM b.year_month
