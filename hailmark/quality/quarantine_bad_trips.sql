-- Builds on: decoded_trips
SELECT file_name,
    CASE
        WHEN company IS NULL THEN 'unknown_license'
        WHEN request_ts IS NULL THEN 'no_request_time'
        WHEN pickup.locationid IS NULL OR dropoff.locationid IS NULL THEN 'unknown_zone'
        WHEN wait_sec < 0 THEN 'negative_wait'
        WHEN year_month <> file_month THEN 'wrong_month'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS trips
FROM decoded_trips
LEFT JOIN zones pickup ON pickup.locationid = pu_id
LEFT JOIN zones dropoff ON dropoff.locationid = do_id
GROUP BY ALL
