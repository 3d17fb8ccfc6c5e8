-- Builds on: popular_location
SELECT year_month, row_number() OVER busiest::INTEGER AS pos, pu_id, trips, rank, share_pct,
    trips - lead(trips) OVER busiest AS lead_trips
FROM popular_location
WHERE year_month IS NOT NULL AND pu_id IS NOT NULL
WINDOW busiest AS (PARTITION BY year_month ORDER BY trips DESC, pu_id)
QUALIFY pos <= 10
