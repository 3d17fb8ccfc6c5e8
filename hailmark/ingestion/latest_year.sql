SELECT latest_year, 'source/' || latest_year || '/' AS source_path,
    'output/preprocess/' || latest_year || '/' AS preprocess_path,
    'output/analyze/' || latest_year || '/' AS analyze_path
FROM (
    SELECT max(nullif(regexp_extract(object_key, '^source/([0-9]{1,9})/', 1), '')::INTEGER)
        AS latest_year
    FROM lake_objects
)
