-- The trips of each file's newest edition, decoded.
WITH winners AS (
    SELECT * FROM (SELECT * FROM trip_updates UNION ALL BY NAME SELECT * FROM trips)
    QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY file_name)
)
SELECT file_name, delivered_at,
    CASE hvfhs_license_num
        WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
        WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
    END AS company,
    strftime(request_datetime, '%Y%m') AS year_month,
    date_trunc('month', request_datetime) AS month_start,
    pulocationid AS pu_id,
    on_scene_datetime AS on_scene_ts,
    round((floor(epoch_us(on_scene_datetime) * 0.000001)
        - floor(epoch_us(request_datetime) * 0.000001)) / 60) AS trip_wait_min
FROM winners
