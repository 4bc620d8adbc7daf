"""Small builders shared by the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sensorflow.sources.dimension import load_snapshot

DAY = dt.datetime(2024, 1, 1)

# The five seed device types.
SEED = [
    (1, "Датчик температуры"),
    (2, "Датчик влажности"),
    (3, "Климат-контроль"),
    (4, "Метеостанция"),
    (5, "Датчик температуры и влажности"),
]


def at(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec, _, ms = s.partition(".")
    return DAY.replace(hour=int(h), minute=int(m), second=int(sec), microsecond=int((ms or "0").ljust(3, "0")) * 1000)


def wire(dev, hms, t, h):
    """A reading as a wire payload (made up for the test)."""
    def num(x):
        return "null" if x is None else repr(float(x))
    dev_s = "null" if dev is None else str(dev)
    return (f'{{"device_type_id": {dev_s}, "event_time": "2024-01-01T{hms}", '
            f'"temperature": {num(t)}, "humidity": {num(h)}}}')


def records(spark, payloads, start_offset=0, partition=0):
    rows = [(partition, start_offset + i, DAY, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, payload string")


def seed_snapshot(spark, rows=SEED):
    table = spark.createDataFrame(rows, "id int, type_name string")
    return load_snapshot(table)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    """Rows as a sorted list of tuples, NaN comparable, for multiset comparisons."""
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def first_col(df, name):
    return [r[name] for r in df.select(F.col(name)).collect()]
