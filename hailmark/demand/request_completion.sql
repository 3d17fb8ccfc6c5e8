-- Builds on: all_requests
SELECT company, year_month, pu_id,
    count(*) AS requests,
    count(*) FILTER (is_matched) AS matched,
    count(*) FILTER (is_trip) AS trips,
    count(*) FILTER (outcome = 'rider_cancelled') AS rider_cancelled,
    count(*) FILTER (outcome = 'driver_cancelled') AS driver_cancelled,
    count(*) FILTER (outcome = 'no_driver') AS no_driver,
    requests - trips - rider_cancelled - driver_cancelled - no_driver AS other_lost,
    trips / requests * 100 AS completion_pct
FROM all_requests
GROUP BY company, year_month, pu_id
