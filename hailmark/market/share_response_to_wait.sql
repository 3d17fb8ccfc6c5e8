-- Builds on: decoded_trips
WITH totals AS (
    SELECT pu_id, month_start, company, count(*) AS trips,
        count(*) FILTER (wait_sec BETWEEN 0 AND 3600) AS waits,
        sum(wait_sec) FILTER (wait_sec BETWEEN 0 AND 3600) AS wait_sum
    FROM decoded_trips
    GROUP BY ALL
), standing AS (
    SELECT pu_id, month_start, own.company,
        (own.wait_sum / own.waits - sum(rival.wait_sum) / sum(rival.waits)) / 60 AS gap,
        own.trips / (own.trips + sum(rival.trips)) * 100 AS share_pct
    FROM totals AS own JOIN totals AS rival USING (pu_id, month_start)
    WHERE own.company <> rival.company
    GROUP BY pu_id, month_start, own.company, own.trips, own.waits, own.wait_sum
), changes AS (
    SELECT company, later.gap - earlier.gap AS slower, later.share_pct - earlier.share_pct AS gained
    FROM standing AS later JOIN standing AS earlier USING (pu_id, company)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
), fitted AS (
    SELECT company, count(*) AS zone_months, corr(slower, gained) AS r,
        regr_slope(gained, slower) AS slope,
        count(DISTINCT slower) > 1 AND count(DISTINCT gained) > 1 AS varies
    FROM changes
    WHERE slower IS NOT NULL
    GROUP BY company
)
SELECT company, zone_months, if(varies, r, NULL) AS corr,
    if(varies, slope, NULL) AS share_pp_per_min
FROM fitted
