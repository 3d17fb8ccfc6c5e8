-- Builds on: decoded_trips
WITH history AS (
    SELECT * FROM decoded_trips WHERE trip_date < DATE '2023-06-01' AND wait_sec BETWEEN 0 AND 3600
), quoted AS (
    SELECT company, request_ts, pu_id, do_id,
        (SELECT avg(wait_sec) FROM history h WHERE h.company = t.company AND h.pu_id = t.pu_id)
            AS by_zone,
        (SELECT avg(wait_sec) FROM history h WHERE h.company = t.company) AS by_company,
        (SELECT avg(wait_sec) FROM history) AS overall
    FROM decoded_trips t
    WHERE trip_date >= DATE '2023-06-01'
)
SELECT company, request_ts, pu_id, do_id, coalesce(by_zone, by_company, overall) AS eta_sec,
    CASE
        WHEN by_zone IS NOT NULL THEN 'zone'
        WHEN by_company IS NOT NULL THEN 'company'
        WHEN overall IS NOT NULL THEN 'all'
    END AS basis
FROM quoted
