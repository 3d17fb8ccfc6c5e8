-- Builds on: decoded_trips
SELECT source_year AS year, count(DISTINCT file_name) AS files, count(*) AS trips
FROM decoded_trips
GROUP BY source_year
