-- Every trip with its company, date, month, wait and the year and month its file is named for.
SELECT
    *,
    CASE hvfhs_license_num
        WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
        WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
    END AS company,
    request_datetime::DATE AS trip_date,
    strftime(request_datetime, '%Y%m') AS year_month,
    date_trunc('month', request_datetime) AS month_start,
    pulocationid AS pu_id,
    dolocationid AS do_id,
    request_datetime AS request_ts,
    on_scene_datetime AS on_scene_ts,
    (floor(epoch_us(on_scene_datetime) * 0.000001)
        - floor(epoch_us(request_datetime) * 0.000001))::BIGINT AS wait_sec,
    round(wait_sec / 60) AS trip_wait_min,
    split_part(split_part(file_name, '-', 1), '_', -1) AS year_text,
    CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text::INTEGER END AS source_year,
    left(replace(split_part(file_name, '_', -1), '-', ''), 6) AS file_month
FROM trips
