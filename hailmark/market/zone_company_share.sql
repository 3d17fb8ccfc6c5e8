-- Builds on: decoded_trips
WITH shares AS (
    SELECT year_month, month_start, pu_id, company, count(*) AS trips,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY year_month, pu_id) AS share_pct
    FROM decoded_trips
    WHERE year_month IS NOT NULL AND pu_id IS NOT NULL
    GROUP BY year_month, month_start, pu_id, company
), named AS (
    SELECT *,
        row_number() OVER (PARTITION BY year_month, pu_id ORDER BY trips DESC, company) = 1
            AS is_leader
    FROM shares
    WHERE company IS NOT NULL
)
SELECT n.* EXCLUDE (month_start),
    n.is_leader AND coalesce(p.company <> n.company, false) AS took_lead
FROM named n
LEFT JOIN named p
    ON p.pu_id = n.pu_id AND p.month_start + INTERVAL 1 MONTH = n.month_start AND p.is_leader
