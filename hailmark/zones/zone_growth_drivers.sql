-- Builds on: decoded_trips, popular_location
WITH facets AS (
    SELECT month_start, pu_id, 'company' AS dimension, company AS top_value, 0 AS number
    FROM decoded_trips
    UNION ALL
    SELECT month_start, pu_id, 'hour', hour(request_ts)::VARCHAR, hour(request_ts)
    FROM decoded_trips
    UNION ALL
    SELECT month_start, pu_id, 'destination', do_id::VARCHAR, do_id FROM decoded_trips
), signed AS (
    SELECT *, strftime(month_start, '%Y%m') AS year_month, 1 AS step FROM facets
    UNION ALL
    SELECT *, strftime(month_start + INTERVAL 1 MONTH, '%Y%m'), -1 FROM facets
), gains AS (
    SELECT year_month, pu_id, dimension, top_value, number, sum(step)::BIGINT AS gain
    FROM signed
    WHERE top_value IS NOT NULL
    GROUP BY ALL
)
SELECT year_month, pu_id, dimension, top_value, gain, trips - prev_trips AS zone_gain
FROM gains
JOIN popular_location USING (year_month, pu_id)
WHERE gain > 0 AND trips > prev_trips
QUALIFY row_number() OVER (
    PARTITION BY year_month, pu_id, dimension ORDER BY gain DESC, number, top_value
) = 1
