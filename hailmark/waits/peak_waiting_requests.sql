-- Builds on: decoded_trips
WITH waiting AS (
    SELECT * FROM decoded_trips WHERE pu_id IS NOT NULL AND on_scene_ts > request_ts
), begun AS (
    SELECT pu_id, year_month, request_ts,
        count(*) OVER (PARTITION BY pu_id ORDER BY request_ts) AS so_far
    FROM waiting
), ended AS (
    SELECT DISTINCT pu_id, on_scene_ts,
        count(*) OVER (PARTITION BY pu_id ORDER BY on_scene_ts) AS so_far
    FROM waiting
), counted AS (
    SELECT b.pu_id, year_month, request_ts, b.so_far - coalesce(e.so_far, 0) AS riders
    FROM begun b
    ASOF LEFT JOIN ended e ON e.pu_id = b.pu_id AND b.request_ts >= e.on_scene_ts
)
SELECT pu_id, year_month, count(*) AS requests, max(riders) AS peak_waiting,
    first(request_ts ORDER BY riders DESC, request_ts) AS peak_at
FROM counted
GROUP BY pu_id, year_month
