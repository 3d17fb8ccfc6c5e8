-- Builds on: trips_after_updates
SELECT file_name, year_month, delivered_at, count(*) AS trips, count(on_scene_ts) AS with_on_scene
FROM trips_after_updates
GROUP BY ALL
