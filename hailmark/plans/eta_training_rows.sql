-- Builds on: decoded_trips
SELECT company, trip_date, pu_id, do_id, trip_wait_min AS wait_min
FROM decoded_trips
WHERE wait_sec IS NOT NULL
