-- Builds on: decoded_trips
WITH cells AS (
    SELECT month_start,
        unnest(['company', 'pu_id', 'do_id', 'wait_min']) AS feature,
        unnest([company, pu_id::TEXT, do_id::TEXT, CASE
            WHEN trip_wait_min < 0 THEN 'negative'
            WHEN trip_wait_min > 60 THEN 'over an hour'
            ELSE trip_wait_min::BIGINT::TEXT
        END]) AS value
    FROM decoded_trips
    WHERE trip_wait_min IS NOT NULL
), later AS (
    SELECT month_start, feature, coalesce(value, '') AS value, count(*) AS trips
    FROM cells
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM later
), compared AS (
    SELECT month_start, feature, coalesce(later.trips, 0) AS n, coalesce(earlier.trips, 0) AS prev_n
    FROM later FULL JOIN earlier USING (month_start, feature, value)
), sized AS (
    SELECT *, sum(n) OVER whole AS total, sum(prev_n) OVER whole AS prev_total,
        (n + prev_n) / (total + prev_total) AS pooled
    FROM compared
    WINDOW whole AS (PARTITION BY month_start, feature)
)
SELECT strftime(month_start, '%Y%m') AS year_month, feature, sum(n)::BIGINT AS trips,
    50 * sum(abs(n / total - prev_n / prev_total)) AS shift_pct,
    50 * sum(sqrt(2 / pi() * pooled * (1 - pooled) * (1 / total + 1 / prev_total))) AS noise_pct,
    100 * sum(if(prev_n = 0, n, 0)) / sum(n) AS new_value_pct
FROM sized
WHERE total > 0 AND prev_total > 0
GROUP BY month_start, feature
