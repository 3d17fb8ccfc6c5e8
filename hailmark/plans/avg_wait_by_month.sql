-- Builds on: decoded_trips
SELECT company, year_month, round(avg(trip_wait_min)) AS wait_min
FROM decoded_trips
WHERE wait_sec IS NOT NULL
GROUP BY company, year_month
