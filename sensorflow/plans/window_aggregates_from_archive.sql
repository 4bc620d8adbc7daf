-- Reference SQL (DuckDB) for the 1-minute window backfill over the typed archive:
-- every row one reading, repeats included, rows without a time or a known id dropped.
WITH enriched AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', r.event_time), TIMESTAMP '1970-01-01') AS window_start,
           d.type_name AS device_type, r.temperature, r.humidity
    FROM sensor_readings r JOIN device_types d ON r.device_type_id = d.id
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
