-- Builds on: decoded_trips
WITH slots AS (
    SELECT company, unnest(range(168)) AS slot
    FROM (SELECT DISTINCT company FROM decoded_trips WHERE request_ts IS NOT NULL)
    WHERE company IS NOT NULL
)
SELECT s.company, (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour,
    count(request_ts) AS trips, count(wait_sec) AS timed_trips, avg(wait_sec) AS avg_wait_sec
FROM slots s
LEFT JOIN decoded_trips t
    ON t.company = s.company AND (isodow(request_ts) - 1) * 24 + hour(request_ts) = slot
GROUP BY s.company, slot
