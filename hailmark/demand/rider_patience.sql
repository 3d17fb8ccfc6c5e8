-- Builds on: all_requests
WITH waits AS (
    SELECT company, wait_sec,
        sum(count(*)) OVER (PARTITION BY company ORDER BY wait_sec DESC)::BIGINT AS at_risk,
        count(*) FILTER (outcome = 'rider_cancelled') AS gave_up
    FROM all_requests
    WHERE wait_sec >= 0
    GROUP BY company, wait_sec
)
SELECT *,
    product(1 - gave_up / at_risk) OVER (PARTITION BY company ORDER BY wait_sec) AS still_willing
FROM waits
WHERE gave_up > 0
