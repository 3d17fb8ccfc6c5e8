-- Builds on: decoded_trips
WITH own AS (
    SELECT year_month, pu_id, company, count(*) AS trips
    FROM decoded_trips
    WHERE year_month IS NOT NULL AND pu_id IS NOT NULL AND company IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT c.company, year_month, pu_id,
        sum(if(o.company <> c.company, trips, 0))::BIGINT AS rival_trips,
        sum(if(o.company = c.company, trips, 0))::BIGINT AS own_trips
    FROM (SELECT DISTINCT company, year_month FROM own) c
    JOIN own o USING (year_month)
    GROUP BY c.company, year_month, pu_id
)
SELECT company, year_month,
    row_number() OVER (PARTITION BY company, year_month ORDER BY rival_trips DESC, pu_id)::INTEGER
        AS pos,
    pu_id, rival_trips, own_trips
FROM candidates
WHERE rival_trips > 0
QUALIFY pos <= 10
