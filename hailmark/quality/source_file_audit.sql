-- Builds on: decoded_trips
SELECT file_name, file_month, count(*) AS trips,
    count(*) FILTER (year_month < file_month) AS earlier_month,
    count(*) FILTER (year_month = file_month) AS own_month,
    count(*) FILTER (year_month > file_month) AS later_month,
    count(*) - count(request_ts) AS no_request, count(*) - count(on_scene_ts) AS no_on_scene,
    count(*) - count(pu_id) AS no_pu_id, count(*) - count(do_id) AS no_do_id,
    min(request_ts) AS first_request, max(request_ts) AS last_request
FROM decoded_trips
GROUP BY file_name, file_month
