-- Builds on: decoded_trips
WITH by_period AS (
    SELECT *, unnest([year_month, strftime(request_ts, '%Y'), 'all']) AS period
    FROM decoded_trips
    WHERE request_ts IS NOT NULL
), sizes AS (
    SELECT period, if(grouping(company) = 1, 'all', coalesce(company, 'Other')) AS company,
        count(*) AS trips,
        coalesce(sum(trip_miles) FILTER (isfinite(trip_miles)), 0) AS miles,
        coalesce(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)), 0) AS revenue
    FROM by_period
    GROUP BY period, ROLLUP (company)
)
SELECT s.*, s.trips / m.trips * 100 AS trip_share_pct,
    s.revenue / nullif(m.revenue, 0) * 100 AS revenue_share_pct
FROM sizes s
JOIN sizes m ON m.period = s.period AND m.company = 'all'
