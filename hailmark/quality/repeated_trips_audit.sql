-- Builds on: decoded_trips
WITH copies AS (
    SELECT * EXCLUDE (file_name, file_month, year_text, source_year),
        count(*) AS copies, count(DISTINCT file_name) AS files
    FROM decoded_trips
    GROUP BY ALL
)
SELECT company, year_month, sum(copies)::BIGINT AS trips, count(*) AS distinct_trips,
    sum(copies - files)::BIGINT AS same_file_repeats, sum(files - 1)::BIGINT AS cross_file_repeats
FROM copies
GROUP BY company, year_month
