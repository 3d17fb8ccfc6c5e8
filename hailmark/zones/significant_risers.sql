-- Builds on: popular_location
WITH moves AS (
    SELECT year_month, pu_id, trips, rank, rank_var, ceil(rank / 10)::INTEGER AS band
    FROM popular_location
    WHERE rank_var IS NOT NULL
), bands AS (
    SELECT band, sum(abs(rank_var)) AS movement, count(*) AS size FROM moves GROUP BY band
)
SELECT moves.*, movement / size AS band_volatility
FROM moves
JOIN bands USING (band)
WHERE rank_var * size > 2 * movement
