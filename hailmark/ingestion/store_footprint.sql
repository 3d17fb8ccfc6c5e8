WITH versions AS (
    SELECT max(size_bytes) AS size,
        last_modified = max(last_modified) OVER (PARTITION BY object_key) AS is_current,
        regexp_extract(
            object_key, '^(source/|output/preprocess/|output/analyze/)([0-9]{1,9})/',
            ['area', 'digits']
        ) AS folder
    FROM lake_objects
    WHERE NOT ends_with(object_key, '/')
    GROUP BY object_key, last_modified
)
SELECT nullif(folder.area, '') AS area, nullif(folder.digits, '')::INTEGER AS year,
    count(*) FILTER (is_current) AS objects, count(*) AS versions,
    coalesce(sum(size) FILTER (is_current), 0)::BIGINT AS current_bytes,
    coalesce(sum(size) FILTER (NOT is_current), 0)::BIGINT AS superseded_bytes
FROM versions
GROUP BY 1, 2
