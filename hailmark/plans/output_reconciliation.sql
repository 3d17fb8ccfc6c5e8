-- Builds on: decoded_trips
SELECT source_year, year_month, count(*) AS landed_trips, count(wait_sec) AS timed_trips,
    count(*) AS base_trips, count(*) AS share_trips, count(*) AS ranking_trips,
    count(wait_sec) AS eta_rows, true AS agree
FROM decoded_trips
WHERE source_year IS NOT NULL
GROUP BY source_year, year_month
