"""Reference SQL (DuckDB dialect) stating what some jobs return, for cross-checking.

Each statement reads the stored tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def window_backfill_sql(minutes: int = 1) -> str:
    """The window backfill over stored topic records, for a window of ``minutes``."""
    return _sql("window_aggregates_from_messages").replace("INTERVAL 1 MINUTE", f"INTERVAL {int(minutes)} MINUTE")


#: The five seed device types as a DuckDB relation, replacing stored names of the same ids.
_SEEDED_TYPES = """device_types AS (
    SELECT * FROM (VALUES (1, 'Датчик температуры'), (2, 'Датчик влажности'), (3, 'Климат-контроль'),
                          (4, 'Метеостанция'), (5, 'Датчик температуры и влажности')) AS s(id, type_name)
    UNION ALL
    SELECT id, type_name FROM device_types WHERE id NOT IN (1, 2, 3, 4, 5)
), """


def with_seeded_types(sql: str) -> str:
    """``sql`` run against the dimension after the seed types are upserted."""
    head, _, rest = sql.partition("WITH ")
    return head + "WITH " + _SEEDED_TYPES + rest


def split_at_watermark(minutes: int = 1, delay_seconds: int = 2, closed: bool = True, seeded: bool = False) -> str:
    """Backfill rows on one side of the final watermark (greatest parsed event time minus the delay).

    ``closed`` keeps windows ending at or before it (what a stream has emitted once the
    whole input arrived in one trigger); otherwise the windows still open.
    """
    backfill = window_backfill_sql(minutes)
    if seeded:
        backfill = with_seeded_types(backfill)
    op = "<=" if closed else ">"
    return (
        f"SELECT agg.* FROM ({backfill}) AS agg, "
        f"(SELECT max(event_time) - INTERVAL {int(delay_seconds)} SECOND AS mark FROM ({_sql('parse_readings')}) AS p) AS w "
        f"WHERE agg.window_end {op} w.mark"
    )


def reference_sql() -> dict[str, str]:
    return {
        "batch_window_backfill": window_backfill_sql(1),
        "archive_window_backfill": _sql("window_aggregates_from_archive"),
        "landing_window_aggregates": _sql("window_aggregates_from_landing"),
        "dimension_count": "SELECT CAST(count(*) AS BIGINT) AS type_count FROM device_types",
        "dimension_listing": _sql("dimension_listing"),
        "shared_type_names": _sql("shared_type_names"),
        "rejected_update_batches": _sql("rejected_update_batches"),
        "duplicate_deliveries": _sql("duplicate_deliveries"),
        "stream_window_aggregates": split_at_watermark(1, 2),
        "stream_window_aggregates_hourly": split_at_watermark(60, 2),
        "stream_watermark_delay": split_at_watermark(1, 60),
        "stream_open_windows": split_at_watermark(1, 2, closed=False),
        "service_entry": split_at_watermark(1, 2, seeded=True),
        "aggregates_merge_upsert": window_backfill_sql(1),
    }
