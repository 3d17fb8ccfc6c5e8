-- Builds on: decoded_trips
SELECT year_month, count(*) AS trips, count(*) FILTER (file_month <> year_month) AS from_other_files
FROM decoded_trips
WHERE year_month IN (SELECT file_month FROM decoded_trips)
GROUP BY year_month
