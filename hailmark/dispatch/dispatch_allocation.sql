WITH demand AS (
    SELECT isodow(request_datetime)::INTEGER AS weekday, hour(request_datetime)::INTEGER AS hour,
        pulocationid AS pu_id, count(*) AS trips
    FROM trips
    WHERE request_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
), quotas AS (
    SELECT *, 1000 * trips // sum(trips) OVER slot AS whole,
        1000 * trips % sum(trips) OVER slot AS rest
    FROM demand
    WINDOW slot AS (PARTITION BY weekday, hour)
)
SELECT weekday, hour, pu_id, trips,
    (whole + if(
        row_number() OVER (slot ORDER BY rest DESC, pu_id) <= 1000 - sum(whole) OVER slot, 1, 0
    ))::BIGINT AS vehicles
FROM quotas
WINDOW slot AS (PARTITION BY weekday, hour)
