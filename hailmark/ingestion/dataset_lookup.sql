SELECT url AS dataset_link,
    coalesce((SELECT max(id) FROM dataset_meta m WHERE m.dataset_link = url)::VARCHAR, 'NA')
        AS dataset_id,
    count(*) AS fetches
FROM fetch_reports
GROUP BY url
