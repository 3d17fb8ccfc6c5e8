-- Builds on: decoded_trips
WITH loaded AS (
    SELECT company, wait_sec,
        count(*) OVER (
            PARTITION BY pu_id ORDER BY request_ts
            RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS earlier
    FROM decoded_trips
    WHERE request_ts IS NOT NULL AND pu_id IS NOT NULL
)
SELECT company, if(earlier = 0, 0, 2 ** floor(log2(greatest(earlier, 1))))::BIGINT AS load_band,
    count(*) AS timed_trips, avg(wait_sec) AS avg_wait_sec
FROM loaded
WHERE wait_sec IS NOT NULL
GROUP BY ALL
