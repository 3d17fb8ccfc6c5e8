-- Builds on: decoded_trips
WITH daily AS (
    SELECT company, avg(wait_sec) AS wait,
        sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)) AS revenue
    FROM decoded_trips
    WHERE company IS NOT NULL
    GROUP BY company, trip_date
), fitted AS (
    SELECT company, count(*) AS days, corr(wait, revenue) AS r, regr_slope(revenue, wait) AS slope,
        count(DISTINCT wait) > 1 AND count(DISTINCT revenue) > 1 AS varies
    FROM daily
    WHERE wait IS NOT NULL AND revenue IS NOT NULL
    GROUP BY company
)
SELECT company, days, if(varies, r, NULL) AS corr, if(varies, slope, NULL) AS revenue_per_wait_sec
FROM fitted
