-- Reference SQL (DuckDB): device types with their 1-based rank by id.
SELECT id, type_name, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position
FROM device_types
