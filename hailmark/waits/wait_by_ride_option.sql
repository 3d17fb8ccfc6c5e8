-- Builds on: decoded_trips
WITH flags AS (
    SELECT company, year_month, wait_sec, 'shared' AS ride_option,
        shared_request_flag IS NOT DISTINCT FROM 'Y' AS asked, shared_match_flag = 'Y' AS granted
    FROM decoded_trips
    UNION ALL
    SELECT company, year_month, wait_sec, 'wheelchair',
        wav_request_flag IS NOT DISTINCT FROM 'Y', wav_match_flag = 'Y'
    FROM decoded_trips
)
SELECT company, year_month, ride_option, count(*) FILTER (asked) AS requested,
    count(*) FILTER (asked AND granted) AS matched, 100 * matched / requested AS match_pct,
    avg(wait_sec) FILTER (asked) AS avg_wait_sec,
    avg_wait_sec - avg(wait_sec) FILTER (NOT asked) AS extra_wait_sec
FROM flags
WHERE year_month IS NOT NULL
GROUP BY company, year_month, ride_option
HAVING requested > 0
