-- Every trip and every different lost request, with its company, month and wait.
SELECT
    CASE hvfhs_license_num
        WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
        WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
    END AS company,
    strftime(request_datetime, '%Y%m') AS year_month,
    pulocationid AS pu_id,
    (floor(epoch_us(ended_datetime) * 0.000001)
        - floor(epoch_us(request_datetime) * 0.000001))::BIGINT AS wait_sec,
    is_trip, is_matched, coalesce(outcome, '') AS outcome
FROM (
    SELECT *, coalesce(on_scene_datetime, pickup_datetime) AS ended_datetime,
        true AS is_trip, true AS is_matched
    FROM trips
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS is_trip, matched_datetime IS NOT NULL AS is_matched
    FROM unserved_requests
)
