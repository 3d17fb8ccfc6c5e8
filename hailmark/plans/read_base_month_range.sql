-- Builds on: decoded_trips
SELECT trip_date, year_month, count(*) AS trips, count(on_scene_ts) AS with_on_scene,
    count(DISTINCT pu_id) AS pu_zones
FROM decoded_trips
WHERE trip_date BETWEEN DATE '2022-11-01' AND DATE '2023-02-28'
GROUP BY trip_date, year_month
