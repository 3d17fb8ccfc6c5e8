WITH successors AS (
    SELECT file_name, delivered_at AS next_at,
        lag(delivered_at) OVER (PARTITION BY file_name ORDER BY delivered_at) AS own_at
    FROM (SELECT DISTINCT file_name, delivered_at FROM trip_updates)
), superseded AS (
    SELECT t.* REPLACE (next_at AS delivered_at)
    FROM (SELECT * FROM trip_updates UNION ALL BY NAME SELECT * FROM trips) t
    JOIN successors s ON s.file_name = t.file_name AND own_at IS NOT DISTINCT FROM t.delivered_at
), labelled AS (
    SELECT *, 'kept' AS fate FROM (FROM trip_updates INTERSECT ALL FROM superseded)
    UNION ALL
    SELECT *, 'added' FROM (FROM trip_updates EXCEPT ALL FROM superseded)
    UNION ALL
    SELECT *, 'dropped' FROM (FROM superseded EXCEPT ALL FROM trip_updates)
)
SELECT file_name, delivered_at, count(*) FILTER (fate <> 'dropped') AS trips,
    count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate = 'dropped') AS dropped
FROM labelled
GROUP BY file_name, delivered_at
