-- Builds on: decoded_trips
SELECT company, trip_date, year_month, pu_id, do_id, request_ts, on_scene_ts
FROM decoded_trips
