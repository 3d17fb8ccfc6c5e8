-- Builds on: decoded_trips
SELECT company, trip_wait_min::BIGINT AS wait_min, count(*) AS trips,
    100 * sum(count(*)) OVER (PARTITION BY company ORDER BY trip_wait_min)
        / sum(count(*)) OVER (PARTITION BY company) AS cumulative_pct
FROM decoded_trips
WHERE wait_sec IS NOT NULL
GROUP BY company, trip_wait_min
