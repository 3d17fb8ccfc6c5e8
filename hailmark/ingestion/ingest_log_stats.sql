WITH parsed AS (
    SELECT dataset_id, message,
        nullif(regexp_extract(message, '^Upload ([0-9]{1,9})s elapsed\.$', 1), '')::BIGINT AS chunk,
        nullif(regexp_extract(message, '^total ([0-9]{1,9})s elapsed\.$', 1), '')::BIGINT AS total
    FROM dataset_log
)
SELECT dataset_id, count(chunk) AS chunks, coalesce(sum(chunk), 0)::BIGINT AS upload_sec,
    max(chunk) AS max_chunk_sec, coalesce(sum(total), 0)::BIGINT AS total_sec,
    bool_or(message = 'S3 upload completed.') AS completed
FROM parsed
GROUP BY dataset_id
