-- Builds on: decoded_trips
SELECT company, trip_date, count(*) AS trips,
    round(count(*) / sum(count(*)) OVER (PARTITION BY trip_date) * 100, 2) AS share_pct,
    100 * sum(count(*)) OVER (
        PARTITION BY company ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING
    ) / sum(count(*)) OVER (ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING) AS share_7d_pct
FROM decoded_trips
WHERE trip_date IS NOT NULL
GROUP BY company, trip_date
