SELECT coalesce(max(dataset_id), 1) AS latest_id
FROM dataset_log
WHERE message = 'S3 upload completed.'
