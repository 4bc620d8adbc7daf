-- Reference SQL (DuckDB) for the lenient parse of every landed line.
WITH objects AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
    FROM landing_lines
), texts AS (
    SELECT file_name, line_no,
           json_type(j, '$.device_type_id') AS id_type, json_extract_string(j, '$.device_type_id') AS id_text,
           json_type(j, '$.event_time') AS time_type, json_extract_string(j, '$.event_time') AS time_text,
           json_type(j, '$.temperature') AS t_type, json_extract_string(j, '$.temperature') AS t_text,
           json_type(j, '$.humidity') AS h_type, json_extract_string(j, '$.humidity') AS h_text
    FROM objects
), readings AS (
    SELECT file_name, line_no,
        CASE WHEN id_type IN ('BIGINT', 'UBIGINT')
                  OR (id_type = 'VARCHAR' AND regexp_full_match(id_text, '[+-]?[0-9]+'))
             THEN TRY_CAST(id_text AS INTEGER) END AS device_type_id,
        CASE WHEN time_type = 'VARCHAR'
                  AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%g') END AS event_time,
        CASE WHEN t_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (t_type = 'VARCHAR' AND regexp_full_match(t_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'))
             THEN TRY_CAST(t_text AS DOUBLE) END AS temperature,
        CASE WHEN h_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (h_type = 'VARCHAR' AND regexp_full_match(h_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'))
             THEN TRY_CAST(h_text AS DOUBLE) END AS humidity
    FROM texts
)
SELECT * FROM readings
