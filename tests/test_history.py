"""The history by minute, hour and day, against plain Python."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from statistics import mean, median

from helpers import at, rows_of
from sensorflow.operators.audits import landing_file_inventory, without_copied_files
from sensorflow.operators.partials import daily_quantiles, humidity_sketches, minute_partials, roll_up
from sensorflow.session import run_folder
from sensorflow.sources.history import SOURCES, History

SCHEMA = "event_time timestamp, temperature double, humidity double, device_type string, source string"


def readings(seed, n, days=2):
    """Made-up readings, some without one of the measures."""
    rng = random.Random(seed)
    value = lambda: rng.choice([None, math.nan, *(round(rng.uniform(-20, 90), 1) for _ in range(12))])
    time = lambda: at("00:00:00") + dt.timedelta(seconds=rng.randrange(86400 * days))
    return [(time(), value(), value(), rng.choice("ab"), rng.choice(SOURCES)) for _ in range(n)] + [(at("07:00:00"), None, math.nan, "c", "topic")]


def plain(rows):
    half_up = lambda x: math.floor(round(abs(x), 9) * 10 + 0.5 + 1e-9) / 10 * (1 if x >= 0 else -1) + 0.0
    groups = {}
    for row in rows:
        for grain, start in (("hour", row[0].replace(minute=0, second=0)), ("day", row[0].replace(hour=0, minute=0, second=0))):
            groups.setdefault((grain, start, row[3]), []).append(row)
    numbers = lambda group, i: [r[i] for r in group if r[i] is not None and not math.isnan(r[i])]
    out = []
    for key, group in groups.items():
        t, h = numbers(group, 1), numbers(group, 2)
        counts = [sum(r[4] == s for r in group) for s in SOURCES]
        out.append((*key, half_up(mean(t)) if t else None, half_up(median(h)) if h else None, len(group), *counts))
    return sorted(out, key=repr)


def partials(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    parts = [minute_partials(table.where(f"source = '{s}'"), s) for s in SOURCES]
    return parts[0].union(parts[1]).union(parts[2])


def test_hours_and_days_equal_those_of_single_readings(spark):
    rows = readings(1, 900)
    assert rows_of(roll_up(partials(spark, rows), SOURCES)) == plain(rows)


def test_later_loads_change_their_own_days_only_and_replace_themselves(spark):
    first, late = readings(2, 300, days=3), [r for r in readings(3, 100) if r[0].day == 2]
    history = History(run_folder(spark, "history"))
    history.add(partials(spark, first), "first")
    history.refresh(spark, "first")
    assert rows_of(history.periods(spark)) == plain(first)
    files = lambda: {f for f in history.periods(spark).inputFiles()}
    before = files()
    for _ in range(2):
        history.add(partials(spark, late), "late")
        history.refresh(spark, "late")
    assert rows_of(history.periods(spark)) == plain(first + late)
    assert {f.split("day=")[1][:10] for f in before - files()} == {"2024-01-02"}


def test_lines_of_copied_files_are_left_out(spark):
    """Made-up files: the second repeats the first, the third has the same lines in another order."""
    files = {"a": ["1", "2"], "a-r1": ["1", "2"], "b": ["2", "1"], "c": ["1"]}
    rows = [(f, at(f"10:00:0{i}.000"), n, line) for i, f in enumerate(files) for n, line in enumerate(files[f], 1)]
    lines = spark.createDataFrame(rows, "file_name string, file_mtime timestamp, line_no int, line string")
    copies = {r["file_name"]: r["copy_of"] for r in landing_file_inventory(lines).collect()}
    assert copies == {"a": None, "a-r1": "a", "b": None, "c": None}
    assert rows_of(without_copied_files(lines), ["file_name", "line"]) == [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("c", "1")]


def test_merged_sketches_stay_within_one_percent(spark):
    rng = random.Random(8)
    rows = [(at("00:00:00") + dt.timedelta(seconds=rng.randrange(86400)), None, v, "a", "topic")
            for v in [round(rng.gauss(50, 9), 3) for _ in range(60_000)] + [None, math.nan] * 50]
    rows.append((at("00:00:00"), None, None, "none", "topic"))
    folder = run_folder(spark, "sketches")
    humidity_sketches(spark.createDataFrame(rows, SCHEMA)).write.parquet(folder)
    found = daily_quantiles(spark.read.parquet(folder), (5, 25, 50, 75, 95)).orderBy("percent").collect()
    values = sorted(r[2] for r in rows if r[2] is not None and not math.isnan(r[2]))
    assert [r["approx_humidity"] for r in found if r["device_type"] == "none"] == [None] * 5
    for r in (r for r in found if r["device_type"] == "a"):
        low, high = bisect_left(values, r["approx_humidity"]) + 1, bisect_right(values, r["approx_humidity"])
        target, n = r["percent"] / 100 * len(values), r["humidities"]
        assert n == len(values) and low <= high and max(low - target, target - high, 0) <= 0.01 * n + 1
