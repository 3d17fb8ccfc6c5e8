SELECT id, dataset_link,
    string_split(dataset_link, '/')[-1] AS file_name,
    string_split(string_split(file_name, '-')[1], '_')[-1] AS year,
    left(replace(string_split(file_name, '_')[-1], '-', ''), 6) AS year_month,
    'source/' || year || '/' || file_name AS target_key,
    coalesce(
        regexp_full_match(year, '[0-9]{4}') AND left(year_month, 4) = year
            AND regexp_full_match(substr(year_month, 5), '0[1-9]|1[0-2]'),
        false
    ) AS well_formed
FROM dataset_meta
