-- Builds on: latest_dataset_id
SELECT id, dataset_link
FROM dataset_meta
WHERE id IN (
    SELECT unnest(if(latest_id = 1, [1, 2], [latest_id + 1, latest_id + 2])) FROM latest_dataset_id
)
