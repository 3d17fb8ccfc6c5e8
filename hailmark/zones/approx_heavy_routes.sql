-- Builds on: decoded_trips
SELECT company, pu_id, do_id, count(*) AS est_trips,
    sum(count(*)) OVER (PARTITION BY company)::BIGINT AS company_trips
FROM decoded_trips
WHERE company IS NOT NULL AND pu_id IS NOT NULL AND do_id IS NOT NULL
GROUP BY company, pu_id, do_id
QUALIFY est_trips * 1000 >= company_trips
