-- Builds on: avg_wait_by_month, market_share
SELECT company, count(*) AS months,
    CASE WHEN count(DISTINCT wait_min) > 1 AND count(DISTINCT share_pct) > 1
        THEN corr(wait_min, share_pct)
    END AS corr
FROM avg_wait_by_month
JOIN market_share USING (company, year_month)
GROUP BY company
