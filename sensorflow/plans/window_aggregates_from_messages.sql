-- Reference SQL (DuckDB) for the 1-minute window backfill over stored topic records:
-- each (partition, offset) once, payload parsed leniently, inner join to the
-- dimension, mean temperature / interpolated median humidity rounded half up to
-- one decimal after rounding to 9 decimals, NaN kept as NaN.
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, payload FROM sensor_messages
), objects AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN payload END AS j
    FROM records
), texts AS (
    SELECT kafka_partition, kafka_offset,
           json_type(j, '$.device_type_id') AS id_type, json_extract_string(j, '$.device_type_id') AS id_text,
           json_type(j, '$.event_time') AS time_type, json_extract_string(j, '$.event_time') AS time_text,
           json_type(j, '$.temperature') AS t_type, json_extract_string(j, '$.temperature') AS t_text,
           json_type(j, '$.humidity') AS h_type, json_extract_string(j, '$.humidity') AS h_text
    FROM objects
), readings AS (
    SELECT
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
), enriched AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, r.event_time, TIMESTAMP '1970-01-01') AS window_start,
           d.type_name AS device_type, r.temperature, r.humidity
    FROM readings r JOIN device_types d ON r.device_type_id = d.id
    WHERE r.event_time IS NOT NULL
), grouped AS (
    SELECT window_start, device_type, avg(temperature) AS t, quantile_cont(humidity, 0.5) AS h, count(*) AS n
    FROM enriched GROUP BY window_start, device_type
)
SELECT window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       strftime(window_start, '%H:%M') AS window_time,
       device_type,
       CASE WHEN isnan(t) THEN t ELSE CAST(round(CAST(t AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS avg_temperature,
       CASE WHEN isnan(h) THEN h ELSE CAST(round(CAST(h AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS median_humidity,
       CAST(n AS BIGINT) AS events_count
FROM grouped
