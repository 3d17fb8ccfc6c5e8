-- Builds on: trips_after_updates
SELECT year_month, file_name, company, count(*) AS trips, count(on_scene_ts) AS with_on_scene
FROM trips_after_updates
GROUP BY ALL
