WITH reports AS (
    SELECT *, (SELECT max(id) FROM dataset_meta WHERE dataset_link = url) AS dataset_id
    FROM fetch_reports
), appended AS (
    SELECT dataset_id, dag, run_id, ti, logical_date, unnest([
        url,
        'Download & S3 upload started.',
        if(http_ok, 'S3 upload completed.', NULL),
        'Download & S3 upload completed.',
        'total ' || (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 || 's elapsed.'
    ]) AS message
    FROM reports
    UNION ALL
    SELECT dataset_id, dag, run_id, ti, logical_date, unnest([
        'Uploading Chunk ' || c.chunk_no || ' to S3 started.',
        'Uploading Chunk ' || c.chunk_no || ' to S3 completed.',
        'Upload ' || (epoch_us(c.ended_at) - epoch_us(c.started_at)) // 1000000 || 's elapsed.',
        '{"PartNumber": ' || c.chunk_no || ', "ETag": "'
            || replace(replace(c.etag, '\', '\\'), '"', '\"') || '"}'
    ])
    FROM (SELECT *, unnest(chunks) AS c FROM reports WHERE http_ok)
)
SELECT * EXCLUDE (logged_at) FROM dataset_log
UNION ALL
SELECT * FROM appended WHERE message IS NOT NULL
