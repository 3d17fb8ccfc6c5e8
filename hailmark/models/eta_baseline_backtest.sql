-- Builds on: decoded_trips
WITH estimated AS (
    SELECT company, year_month, wait_sec,
        CASE WHEN company IS NOT NULL AND pu_id IS NOT NULL THEN avg(wait_sec) OVER (
            PARTITION BY company, pu_id
            ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) END AS by_zone,
        CASE WHEN company IS NOT NULL THEN avg(wait_sec) OVER (
            PARTITION BY company
            ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) END AS by_company,
        avg(wait_sec) OVER (
            ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS overall
    FROM decoded_trips
    WHERE wait_sec BETWEEN 0 AND 3600
)
SELECT company, year_month, count(*) AS scored_trips, count(*) - count(by_zone) AS fallback_trips,
    avg(abs(wait_sec - coalesce(by_zone, by_company, overall))) AS mae_sec,
    sqrt(avg((wait_sec - coalesce(by_zone, by_company, overall)) ** 2)) AS rmse_sec
FROM estimated
WHERE overall IS NOT NULL
GROUP BY company, year_month
