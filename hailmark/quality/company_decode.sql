-- Builds on: decoded_trips
SELECT hvfhs_license_num AS license, company, count(*) AS trips,
    count(DISTINCT dispatching_base_num) AS bases,
    min(year_month) AS first_month, max(year_month) AS last_month
FROM decoded_trips
GROUP BY ALL
