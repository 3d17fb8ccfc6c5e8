-- Builds on: file_routing, completed_ids
WITH offered AS (
    SELECT id, id IN (FROM completed_ids) AS done,
        (SELECT count(*) FROM trips t WHERE t.file_name = r.file_name) AS size
    FROM file_routing r
)
SELECT id,
    CASE WHEN done THEN 'done_before' WHEN size = 0 THEN 'unavailable' ELSE 'landed' END AS status,
    if(done, 0, size) AS landed_rows
FROM offered
