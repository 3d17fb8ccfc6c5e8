WITH objects AS (
    SELECT last_modified, unnest(regexp_extract(
        object_key,
        '^(source|output/preprocess|output/analyze)/([0-9]{1,9})/([^/]*/)?',
        ['stage', 'digits', 'folder']
    ))
    FROM lake_objects
    WHERE NOT ends_with(object_key, '/')
), years AS (
    SELECT nullif(digits, '')::INTEGER AS year,
        max(last_modified) FILTER (stage = 'source') AS landed_at,
        max(last_modified) FILTER (stage = 'output/preprocess') AS preprocessed_at
    FROM objects
    GROUP BY 1
), outputs AS (
    SELECT digits::INTEGER AS year, folder, max(last_modified) AS written_at
    FROM objects
    WHERE stage = 'output/analyze' AND folder IN (
        'avg_elapsed_by_month/', 'elapsed_for_eta_prediction/', 'market_share/', 'popular_location/'
    )
    GROUP BY 1, 2
), analyses AS (
    SELECT year, min(written_at) AS analyzed_at FROM outputs GROUP BY year HAVING count(*) = 4
)
SELECT *,
    CASE
        WHEN preprocessed_at IS NULL OR analyzed_at IS NULL THEN 'missing'
        WHEN preprocessed_at BETWEEN landed_at AND analyzed_at THEN 'current'
        ELSE 'stale'
    END AS status
FROM years LEFT JOIN analyses USING (year)
WHERE landed_at IS NOT NULL
