WITH tasks AS (
    SELECT logical_date::DATE AS run_date,
        count(DISTINCT logged_at) FILTER (message = 'Download & S3 upload started.') AS tries,
        CASE
            WHEN bool_or(message = 'S3 upload completed.') THEN 'uploaded'
            WHEN bool_or(message = 'Download & S3 upload completed.') THEN 'refused'
            WHEN tries > 0 THEN 'cut'
        END AS outcome
    FROM dataset_log
    GROUP BY run_date, ti
)
SELECT run_date, count(*) AS tasks, count(*) FILTER (tries > 1) AS retried,
    count(*) FILTER (outcome = 'uploaded') AS uploaded,
    count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'cut') AS cut,
    100 * uploaded / count(*) AS success_pct
FROM tasks
WHERE outcome IS NOT NULL
GROUP BY run_date
