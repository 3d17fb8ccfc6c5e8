WITH tries AS (
    SELECT DISTINCT ti, logged_at AS started_at,
        dense_rank() OVER (PARTITION BY ti ORDER BY logged_at)::INTEGER AS attempt_no
    FROM dataset_log
    WHERE message = 'Download & S3 upload started.'
), parsed AS (
    SELECT ti, logged_at, message,
        regexp_extract(message, '^Uploading Chunk ([0-9]{1,9}) to S3 started\.$', 1) AS chunk,
        regexp_extract(message, '(?s)^\{"PartNumber": ([0-9]{1,9}), "ETag": ".*"\}$', 1) AS receipt
    FROM dataset_log
)
SELECT t.ti, started_at, attempt_no, max(logged_at) AS ended_at,
    count(DISTINCT nullif(chunk, '')::BIGINT) AS chunks_started,
    count(DISTINCT nullif(receipt, '')::BIGINT) AS receipts,
    CASE
        WHEN bool_or(message = 'S3 upload completed.') THEN 'uploaded'
        WHEN bool_or(message = 'Download & S3 upload completed.') THEN 'refused'
        ELSE 'cut'
    END AS outcome
FROM parsed p
ASOF JOIN tries t ON t.ti = p.ti AND logged_at >= started_at
GROUP BY t.ti, started_at, attempt_no
