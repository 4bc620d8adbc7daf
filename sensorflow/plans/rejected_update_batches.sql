-- Reference SQL (DuckDB): change batches the upsert rejects, with the first reason.
SELECT batch_id,
       CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 'null_id'
            WHEN count(*) FILTER (WHERE type_name IS NULL) > 0 THEN 'null_name'
            ELSE 'duplicate_id' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM device_type_updates
GROUP BY batch_id
HAVING count(*) FILTER (WHERE id IS NULL) > 0
    OR count(*) FILTER (WHERE type_name IS NULL) > 0
    OR count(id) > count(DISTINCT id)
