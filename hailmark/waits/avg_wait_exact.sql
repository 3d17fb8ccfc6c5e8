-- Builds on: decoded_trips
SELECT company, year_month, count(*) AS timed_trips,
    avg(wait_sec) AS avg_wait_sec, stddev_samp(wait_sec) AS stddev_wait_sec
FROM decoded_trips
WHERE wait_sec IS NOT NULL
GROUP BY company, year_month
