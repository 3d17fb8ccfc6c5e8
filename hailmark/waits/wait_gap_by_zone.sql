-- Builds on: decoded_trips
WITH own AS (
    SELECT year_month, pu_id, company, count(*) AS timed_trips, sum(wait_sec) AS wait_sum
    FROM decoded_trips
    WHERE wait_sec IS NOT NULL AND company IS NOT NULL AND pu_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT o.year_month, o.pu_id, o.company, o.timed_trips,
        o.wait_sum / o.timed_trips AS avg_wait_sec,
        coalesce(sum(r.timed_trips), 0)::BIGINT AS rival_trips,
        sum(r.wait_sum) / sum(r.timed_trips) AS rival_avg_wait_sec
    FROM own o
    LEFT JOIN own r ON r.year_month = o.year_month AND r.pu_id = o.pu_id AND r.company <> o.company
    GROUP BY ALL
)
SELECT *,
    dense_rank() OVER (PARTITION BY year_month, pu_id ORDER BY avg_wait_sec)::INTEGER AS speed_rank
FROM compared
