-- Builds on: decoded_trips
WITH slots AS (
    SELECT pu_id, month_start,
        date_trunc('hour', request_ts) + to_minutes(minute(request_ts) // 10 * 10) AS slot,
        count(*) AS trips, count(wait_sec) AS waits, sum(wait_sec) AS wait_sum
    FROM decoded_trips
    WHERE pu_id IS NOT NULL AND request_ts IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *,
        sum(trips) OVER (PARTITION BY pu_id, month_start) / (day(last_day(month_start)) * 144)
            AS usual,
        trips >= 5 AND trips > 20 * usual AS is_crowded
    FROM slots
), calm AS (
    SELECT pu_id, month_start, sum(wait_sum) / sum(waits) AS usual_wait_sec
    FROM judged
    WHERE NOT is_crowded
    GROUP BY ALL
), crowded AS (
    SELECT *, slot - to_minutes(10 * row_number() OVER (PARTITION BY pu_id ORDER BY slot)) AS run
    FROM judged
    WHERE is_crowded
), runs AS (
    SELECT pu_id, min(month_start) AS month_start, min(slot) AS started_at,
        count(*) * 10 AS minutes, sum(trips)::BIGINT AS trips, sum(usual) AS usual_trips,
        sum(wait_sum) / sum(waits) AS avg_wait_sec
    FROM crowded
    GROUP BY pu_id, run
)
SELECT * EXCLUDE (month_start)
FROM runs LEFT JOIN calm USING (pu_id, month_start)
