-- Builds on: decoded_trips
SELECT pu_id, trip_date + INTERVAL (hour(request_ts)) HOUR AS hour_start, count(*) AS trips,
    count(wait_sec) AS timed_trips, avg(wait_sec) AS avg_wait_sec, max(wait_sec) AS max_wait_sec
FROM decoded_trips
WHERE request_ts IS NOT NULL AND pu_id IS NOT NULL
GROUP BY ALL
