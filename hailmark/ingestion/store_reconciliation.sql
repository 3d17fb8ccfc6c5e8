-- Builds on: file_routing, completed_ids
WITH expected AS (
    SELECT target_key AS object_key, max(id) AS dataset_id,
        bool_or(id IN (FROM completed_ids)) AS logged
    FROM file_routing
    WHERE dataset_link IS NOT NULL
    GROUP BY target_key
), listed AS (
    SELECT object_key, count(DISTINCT last_modified) AS seen,
        first(size_bytes ORDER BY last_modified DESC, size_bytes DESC NULLS LAST) AS size_bytes
    FROM lake_objects
    WHERE object_key IN (SELECT object_key FROM expected)
        OR starts_with(object_key, 'source/') AND NOT ends_with(object_key, '/')
    GROUP BY object_key
)
SELECT object_key, dataset_id, coalesce(seen, 0) AS versions, size_bytes,
    CASE
        WHEN dataset_id IS NULL THEN 'stray'
        WHEN seen IS NULL THEN if(logged, 'lost', 'pending')
        WHEN NOT logged THEN 'unlogged'
        WHEN size_bytes IS NULL OR size_bytes <= 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM expected
FULL JOIN listed USING (object_key)
