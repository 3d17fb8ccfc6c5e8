-- Builds on: decoded_trips
WITH delivered AS (
    SELECT DISTINCT file_month AS year_month
    FROM decoded_trips
    WHERE regexp_full_match(file_month, '[0-9]{4}(0[1-9]|1[0-2])')
), active AS (
    SELECT company, year_month, count(*) AS trips_before,
        lead(year_month) OVER history AS back_in, lead(count(*)) OVER history AS trips_after
    FROM decoded_trips SEMI JOIN delivered USING (year_month)
    WHERE company IS NOT NULL
    GROUP BY company, year_month
    WINDOW history AS (PARTITION BY company ORDER BY year_month)
)
SELECT company, min(d.year_month) AS first_month, max(d.year_month) AS last_month,
    count(*)::INTEGER AS months, if(back_in IS NULL, 'stopped', 'gap') AS kind,
    trips_before, trips_after
FROM active a
JOIN delivered d ON d.year_month > a.year_month AND (back_in IS NULL OR d.year_month < back_in)
GROUP BY company, a.year_month, back_in, trips_before, trips_after
