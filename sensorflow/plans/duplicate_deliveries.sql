-- Reference SQL (DuckDB): payloads held by more than one stored row.
SELECT payload,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) AS BIGINT) AS stored_rows
FROM sensor_messages
WHERE payload IS NOT NULL
GROUP BY payload
HAVING count(*) > 1
