-- Builds on: decoded_trips
WITH daily AS (
    SELECT pu_id, trip_date, count(*) AS trips,
        sum(count(*)) OVER (PARTITION BY trip_date) AS city,
        sum(count(*)) OVER (
            ORDER BY trip_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS city_before,
        coalesce(sum(count(*)) OVER (
            PARTITION BY pu_id
            ORDER BY trip_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ), 0) AS zone_before
    FROM decoded_trips
    WHERE trip_date IS NOT NULL AND pu_id IS NOT NULL
    GROUP BY pu_id, trip_date
)
SELECT pu_id, trip_date, trips, 100 * trips / city AS share_pct,
    100 * zone_before / city_before AS baseline_share_pct
FROM daily
WHERE trips >= 5 AND trips * city_before > 3 * zone_before * city
