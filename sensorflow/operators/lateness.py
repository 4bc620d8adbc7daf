"""Which readings arrive after the watermark has passed their window.

Records are taken in arrival order ``(kafka_ts, kafka_partition, kafka_offset)``.  A
record's prior watermark is the greatest event time among strictly earlier records
minus the delay; the record is late when its window ends at or before it.

A running maximum over a global order would put every record in one task.  Instead:
a record Y *closes* every window ending at or before ``b(Y) = grid_floor(event_time(Y)
- delay)``, so a record X with window end E is late exactly when the earliest record
closing E, ``first(E) = min{position(Y) : b(Y) >= E}``, arrived before X.  ``first`` is
a suffix minimum over window ends: one row per window end on the time grid, so its
size follows the time span, not the row count.  It is computed per day and then
across days, pinned, counted and broadcast to the records, which never shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorflow.functions.formatting import half_up_1
from sensorflow.operators.enrich import enrich
from sensorflow.operators.parse import parse_records
from sensorflow.operators.windows import check_window
from sensorflow.session import pin
from sensorflow.sources.records import RECORD_KEY, distinct_records

_DAY_MICROS = 86_400_000_000

#: Largest window-end table, in bytes, that the audit broadcasts; beyond it the join shuffles.
BROADCAST_BYTES = 256 << 20
#: Bytes of one of its rows, all of fixed width.
ROW_BYTES = 64

def _position():
    """Arrival position of a record: broker time, then partition, then offset."""
    return F.struct("kafka_ts", *RECORD_KEY)


def _grid_floor(micros, step: int):
    return F.floor(micros / F.lit(step)) * F.lit(step)


def first_closers(timed: DataFrame, minutes: int, delay_seconds: int) -> DataFrame:
    """``end, first``: for each window end, the position of the earliest record closing it.

    ``timed`` has ``kafka_ts``, the record key and a non-null ``event_time``.  Each
    record contributes the end its time closes (with its position) and the end of its
    own window (with no position), so every end a record can ask about has a row;
    both come from one aggregation over one scan.
    """
    step = minutes * 60_000_000
    micros = F.unix_micros("event_time")
    closes = _grid_floor(micros - F.lit(delay_seconds * 1_000_000), step)
    own_end = _grid_floor(micros, step) + F.lit(step)
    pairs = F.array(
        F.struct(closes.alias("end_us"), _position().alias("pos")),
        F.struct(own_end.alias("end_us"), F.lit(None).cast(timed.select(_position().alias("p")).schema["p"].dataType).alias("pos")),
    )
    ends = (
        timed.select(F.explode(pairs).alias("_e"))
        .groupBy(F.col("_e.end_us").alias("end_us"))
        .agg(F.min("_e.pos").alias("_first"))
        .withColumn("_day", F.floor(F.col("end_us") / F.lit(_DAY_MICROS)))
    )
    ends = pin(ends)  # used twice; one row per window end
    later_in_day = Window.partitionBy("_day").orderBy(F.col("end_us").desc()).rowsBetween(Window.unboundedPreceding, 0)
    within = ends.withColumn("_within", F.min("_first").over(later_in_day))
    days = ends.groupBy("_day").agg(F.min("_first").alias("_day_first"))
    # One row per day: a single ordered pass over the days is small.
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = days.select("_day", F.min("_day_first").over(later_days).alias("_after"))
    joined = within.join(after, "_day")
    first = F.least(F.col("_within"), F.col("_after"))
    return joined.select(F.timestamp_micros("end_us").alias("end"), first.alias("first"))


def flag_late(records: DataFrame, lookup: DataFrame, minutes: int = 1, delay_seconds: int = 2,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Known-type records with a time, each with ``window`` and a ``late`` flag (repeats not removed)."""
    check_window(minutes, delay_seconds)
    parsed = parse_records(records, keep=("kafka_ts", *RECORD_KEY, *keep))
    timed = parsed.where(F.col("event_time").isNotNull())
    known = enrich(
        timed.withColumn("window", F.window("event_time", f"{minutes} minutes")),
        lookup,
        keep=("kafka_ts", *RECORD_KEY, *keep),
    )
    first = pin(first_closers(timed, minutes, delay_seconds))
    side = F.broadcast(first) if first.count() * ROW_BYTES <= BROADCAST_BYTES else first
    flagged = known.join(side, known["window.end"] == side["end"], "left")
    late = F.coalesce(F.col("first") < _position(), F.lit(False))
    return flagged.select(*known.columns, late.alias("late"))


def late_readings_audit(records: DataFrame, lookup: DataFrame, minutes: int = 1, delay_seconds: int = 2) -> DataFrame:
    """Per window and type name with at least one late record: late and on-time counts."""
    flagged = flag_late(records, lookup, minutes, delay_seconds)
    once = distinct_records(flagged.select(*RECORD_KEY, "window", "device_type", "late"))
    counts = once.groupBy("window", "device_type").agg(
        F.count_if("late").cast("bigint").alias("late_records"),
        F.count_if(~F.col("late")).cast("bigint").alias("on_time_records"),
    )
    return counts.where(F.col("late_records") > 0).select(
        F.col("window.start").alias("window_start"), "device_type", "late_records", "on_time_records"
    )


def late_records(records: DataFrame, lookup: DataFrame, minutes: int = 1, delay_seconds: int = 2) -> DataFrame:
    """The raw records a record-at-a-time window job drops as late, once each."""
    flagged = flag_late(records, lookup, minutes, delay_seconds, keep=("payload",))
    late = flagged.where("late").select(
        *RECORD_KEY,
        "kafka_ts",
        "payload",
        "event_time",
        F.col("window.start").alias("window_start"),
        "device_type",
    )
    return distinct_records(late)


def window_corrections(records: DataFrame, lookup: DataFrame, minutes: int = 1, delay_seconds: int = 2) -> DataFrame:
    """Windows with late records: values over the on-time records, as published, and over all."""
    flagged = flag_late(records, lookup, minutes, delay_seconds)
    once = distinct_records(flagged.select(*RECORD_KEY, "window", "device_type", "temperature", "humidity", "late"))
    on_time = lambda measure: F.when(~F.col("late"), F.col(measure))
    both = once.groupBy("window", "device_type").agg(
        half_up_1(F.avg(on_time("temperature"))).alias("published_avg_temperature"),
        half_up_1(F.percentile(on_time("humidity"), 0.5)).alias("published_median_humidity"),
        F.count_if(~F.col("late")).alias("published_events_count"),
        half_up_1(F.avg("temperature")).alias("avg_temperature"),
        half_up_1(F.percentile("humidity", 0.5)).alias("median_humidity"),
        F.count(F.lit(1)).alias("events_count"),
    )
    missed = both.where("events_count > published_events_count")
    return missed.select(F.col("window.start").alias("window_start"), *missed.columns[1:])


def latest_before(timed: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (with ``pos``) and ``latest``: the greatest event time, in whole seconds, of earlier records.

    Each second of event time is reduced to the first position that has it.  These rows and the asked
    positions are ordered hour by hour of arrival; what came before an hour is carried into it.
    """
    seconds = timed.groupBy(F.floor(F.unix_micros("event_time") / 1_000_000).alias("second")).agg(F.min(_position()).alias("pos"))
    # At equal positions the question comes first: a record doesn't count for itself.
    rows = seconds.select("pos", "second", F.lit(None).cast(asked.select(F.struct("*").alias("a")).schema["a"].dataType).alias("asked"))
    rows = rows.unionByName(asked.select("pos", F.lit(None).cast("long").alias("second"), F.struct("*").alias("asked")))
    rows = pin(rows.withColumn("hour", F.date_trunc("hour", "pos.kafka_ts")))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("hour").agg(F.max("second").alias("top")).select("hour", F.max("top").over(before).alias("carried"))
    within = Window.partitionBy("hour").orderBy("pos", F.col("second").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("within", F.max("second").over(within)).where("asked is not null").join(carried, "hour")
    return found.select("asked.*", F.greatest("within", "carried").alias("latest"))


def delays_needed(records: DataFrame, lookup: DataFrame, minutes: int = 60, delay_seconds: int = 2) -> DataFrame:
    """The late-arrival audit with ``delay_needed``: the least delay, in seconds, that leaves no record late.

    The watermark never falls, so the last record of a window and type decides.
    """
    flagged = flag_late(records, lookup, minutes, delay_seconds)
    once = distinct_records(flagged.select("kafka_ts", *RECORD_KEY, "window", "device_type", "late"))
    rows = once.groupBy("window", "device_type").agg(
        F.count_if("late").alias("late_records"), F.count_if(~F.col("late")).alias("on_time_records"), F.max(_position()).alias("pos")
    )
    timed = parse_records(records, keep=("kafka_ts", *RECORD_KEY)).where(F.col("event_time").isNotNull())
    found = latest_before(timed, rows.where("late_records > 0"))
    return found.select(
        F.col("window.start").alias("window_start"), "device_type", "late_records", "on_time_records",
        (F.col("latest") - F.unix_seconds("window.end") + 1).alias("delay_needed"),
    )


def drops_by_batch(records: DataFrame, lookup: DataFrame, hours: int = 1, delay_seconds: int = 2) -> DataFrame:
    """Per batch of ``hours`` of arrival: its records, those dropped, and those late record by record.

    A batch drops what lies behind the watermark that the batches before its predecessor have set.
    """
    batch = F.window("kafka_ts", f"{hours} hours")["start"].alias("batch_start")
    once = distinct_records(parse_records(records, keep=("kafka_ts", *RECORD_KEY)).select(*RECORD_KEY, batch, "event_time"))
    batches = pin(once.groupBy("batch_start").agg(F.count(F.lit(1)).alias("records"), F.max("event_time").alias("latest")))
    # One row per batch, so a single ordered pass over them is small.
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -2)
    mark = F.max("latest").over(earlier) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    batches = batches.select("batch_start", "records", mark.alias("watermark"))
    flagged = flag_late(records, lookup, 1, delay_seconds).select(*RECORD_KEY, batch, F.col("window.end").alias("end"), "late")
    counts = distinct_records(flagged).join(F.broadcast(batches), "batch_start").groupBy("batch_start").agg(
        F.count_if(F.col("end") <= F.col("watermark")).alias("dropped_records"), F.count_if("late").alias("late_records")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return batches.join(counts, "batch_start", "left").select("batch_start", "records", zero("dropped_records"), zero("late_records"))
