-- Builds on: decoded_trips
WITH latest AS (
    SELECT * FROM decoded_trips WHERE source_year = (SELECT max(source_year) FROM decoded_trips)
), timed AS (
    SELECT * FROM latest WHERE wait_sec IS NOT NULL
), written (source_year, output, year_month, figure) AS (
    SELECT source_year, 'preprocess', year_month, if(company IS NULL, 0, 1) FROM latest
    UNION ALL
    SELECT source_year, 'elapsed_for_eta_prediction', year_month, trip_wait_min FROM timed
    UNION ALL
    SELECT source_year, 'avg_elapsed_by_month', year_month, round(avg(trip_wait_min))
    FROM timed
    GROUP BY source_year, year_month, company
    UNION ALL
    SELECT source_year, 'market_share', year_month, count(*)
    FROM latest
    GROUP BY source_year, year_month, company
    UNION ALL
    SELECT source_year, 'popular_location', year_month,
        dense_rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC)
    FROM latest
    GROUP BY source_year, year_month, pu_id
)
SELECT source_year, output, year_month, count(*) AS row_count, sum(figure)::BIGINT AS total
FROM written
GROUP BY ALL
