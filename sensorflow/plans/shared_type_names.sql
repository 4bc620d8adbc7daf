-- Reference SQL (DuckDB): names held by two or more ids, ids ascending.
SELECT type_name, list_sort(list(id)) AS ids
FROM device_types
GROUP BY type_name
HAVING count(*) >= 2
