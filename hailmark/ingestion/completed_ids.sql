-- The ids whose upload the log reports as completed.
SELECT DISTINCT dataset_id AS id
FROM dataset_log
WHERE message = 'S3 upload completed.' AND dataset_id IS NOT NULL
