"""Sensor telemetry analytics on Spark.

Readings arrive as JSON messages (a Kafka topic, landed JSON-lines files or a typed
archive).  The library parses them leniently, joins them to a small device-type
dimension and computes per-type event-time window aggregates (mean temperature,
exact median humidity, reading count) in batch backfills and Structured Streaming
jobs, publishing each closed window as a JSON message and a readable report line.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
