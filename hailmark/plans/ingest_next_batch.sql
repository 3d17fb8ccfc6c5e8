-- Builds on: next_batch, file_routing, completed_ids
WITH landed AS (
    SELECT id, file_name, target_key,
        (SELECT count(*) FROM trips t WHERE t.file_name = r.file_name) AS landed_rows
    FROM file_routing r
    WHERE id IN (SELECT id FROM next_batch)
), done_after AS (
    SELECT id FROM completed_ids UNION SELECT id FROM landed WHERE landed_rows > 0
)
SELECT *, landed_rows > 0 AS completed,
    (SELECT coalesce(max(id), 1) FROM done_after) AS cursor_after
FROM landed
