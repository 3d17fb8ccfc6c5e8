-- Builds on: decoded_trips
SELECT company, year_month, count(*) AS trips, count(wait_sec) AS timed_trips,
    count(*) FILTER (wait_sec < 0) AS early_trips,
    100 * avg((wait_sec <= 300)::INTEGER) AS within_5_pct,
    100 * avg((wait_sec <= 600)::INTEGER) AS within_10_pct
FROM decoded_trips
WHERE year_month IS NOT NULL
GROUP BY company, year_month
