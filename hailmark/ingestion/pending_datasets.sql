-- Builds on: completed_ids
SELECT id, dataset_link,
    (
        SELECT count(*) FROM dataset_log
        WHERE dataset_id = m.id AND message = 'Download & S3 upload started.'
    ) AS starts,
    EXISTS (FROM completed_ids c WHERE c.id > m.id) AS skipped,
    (row_number() OVER (ORDER BY id) + 1) // 2 AS batch_no
FROM dataset_meta m
WHERE id NOT IN (FROM completed_ids)
