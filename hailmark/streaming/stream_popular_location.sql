-- Builds on: popular_location
SELECT year_month, pu_id, trips, share_pct, rank, share_var_pp, rank_var
FROM popular_location
