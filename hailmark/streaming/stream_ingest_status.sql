SELECT dataset_id, dataset_link,
    CASE
        WHEN bool_or(message = 'S3 upload completed.') THEN 'loaded'
        WHEN bool_or(message = 'Download & S3 upload completed.') THEN 'failed'
        WHEN bool_or(message = 'Download & S3 upload started.') THEN 'running'
    END AS state,
    count(*) FILTER (message = 'Download & S3 upload started.') AS starts,
    min(logged_at) FILTER (message = 'S3 upload completed.') AS first_loaded_at,
    max(logged_at) FILTER (message = 'S3 upload completed.') AS last_loaded_at
FROM dataset_log
LEFT JOIN dataset_meta ON id = dataset_id
WHERE dataset_id IS NOT NULL
GROUP BY dataset_id, dataset_link
HAVING state IS NOT NULL
