-- Builds on: decoded_trips
WITH own AS (
    SELECT month_start, pu_id, company, count(*) AS trips
    FROM decoded_trips
    WHERE request_ts IS NOT NULL AND pu_id IS NOT NULL
    GROUP BY ALL
), zone_totals AS (
    SELECT month_start, pu_id, sum(trips) AS trips FROM own GROUP BY ALL
), fractions AS (
    SELECT month_start, company,
        sum(trips) / sum(sum(trips)) OVER (PARTITION BY month_start) AS fraction
    FROM own
    GROUP BY month_start, company
), expected AS (
    SELECT f.company, z.month_start, f.fraction,
        sum(z.trips * coalesce(coalesce(po.trips, 0) / pz.trips, f.fraction)) / sum(z.trips) AS kept
    FROM fractions f
    JOIN zone_totals z ON z.month_start = f.month_start + INTERVAL 1 MONTH
    LEFT JOIN zone_totals pz ON pz.month_start = f.month_start AND pz.pu_id = z.pu_id
    LEFT JOIN own po
        ON po.month_start = f.month_start AND po.pu_id = z.pu_id AND po.company = f.company
    WHERE f.company IS NOT NULL
    GROUP BY f.company, z.month_start, f.fraction
), worst AS (
    SELECT p.company, p.month_start + INTERVAL 1 MONTH AS month_start, p.pu_id,
        p.trips - coalesce(n.trips, 0) AS loss
    FROM own p
    LEFT JOIN own n ON n.company = p.company AND n.pu_id = p.pu_id
        AND n.month_start = p.month_start + INTERVAL 1 MONTH
    WHERE loss > 0
    QUALIFY row_number()
        OVER (PARTITION BY p.company, p.month_start ORDER BY loss DESC, p.pu_id) = 1
)
SELECT company, strftime(month_start, '%Y%m') AS year_month,
    100 * e.fraction AS prev_share_pct, 100 * coalesce(f.fraction, 0) AS share_pct,
    100 * e.kept AS expected_share_pct, w.pu_id AS worst_pu_id, w.loss AS worst_loss
FROM expected e
LEFT JOIN fractions f USING (company, month_start)
LEFT JOIN worst w USING (company, month_start)
