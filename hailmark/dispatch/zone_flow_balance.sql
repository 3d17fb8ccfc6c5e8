WITH ends AS (
    SELECT pulocationid AS zone_id, hour(pickup_datetime) AS hour, -1 AS cars FROM trips
    UNION ALL
    SELECT dolocationid, hour(dropoff_datetime), 1 FROM trips
), slots AS (
    SELECT zone_id, unnest(range(24)) AS hour
    FROM (SELECT DISTINCT zone_id FROM ends WHERE zone_id IS NOT NULL AND hour IS NOT NULL)
)
SELECT zone_id, hour::INTEGER AS hour,
    count(*) FILTER (cars = -1) AS pickups, count(*) FILTER (cars = 1) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    sum(coalesce(sum(cars), 0)) OVER (PARTITION BY zone_id ORDER BY hour)::BIGINT AS running_net
FROM slots
LEFT JOIN ends USING (zone_id, hour)
GROUP BY zone_id, hour
