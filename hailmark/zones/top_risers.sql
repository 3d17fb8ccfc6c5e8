-- Builds on: popular_location
SELECT year_month,
    row_number() OVER (PARTITION BY year_month ORDER BY rank_var DESC, pu_id)::INTEGER AS pos,
    pu_id, trips, rank, prev_rank, rank_var
FROM popular_location
WHERE rank_var > 0
QUALIFY pos <= 10
