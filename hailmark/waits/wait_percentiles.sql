-- Builds on: decoded_trips
WITH sorted AS (
    SELECT company, year_month, count(*) AS timed_trips, list(wait_sec ORDER BY wait_sec) AS waits
    FROM decoded_trips
    WHERE wait_sec IS NOT NULL
    GROUP BY company, year_month
)
SELECT company, year_month, timed_trips,
    waits[(timed_trips * 50 + 99) // 100] AS p50_sec,
    waits[(timed_trips * 90 + 99) // 100] AS p90_sec,
    waits[(timed_trips * 99 + 99) // 100] AS p99_sec,
    waits[timed_trips] AS max_sec
FROM sorted
