-- Builds on: decoded_trips
WITH named AS (
    SELECT year_month, pu_id, borough, zone_name, count(*) AS trips
    FROM decoded_trips
    LEFT JOIN zones ON locationid = pu_id
    WHERE year_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(trips) OVER (PARTITION BY year_month, borough)::BIGINT AS borough_trips,
    100 * trips / borough_trips AS zone_share_pct,
    100 * borough_trips / sum(trips) OVER (PARTITION BY year_month) AS borough_share_pct
FROM named
