"""Event-time parsing, formatting and partition values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import EVENT_TIME_FORMAT

# Partition grains: the day is either dashed or compact.
DAY_DASHED = "yyyy-MM-dd"
DAY_COMPACT = "yyyyMMdd"


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text to a UTC timestamp; null when the text does not match ``fmt``."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def timestamp_label(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text (always three fraction digits)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def time_partition_keys(
    df: DataFrame,
    ts: str,
    names: tuple[str, str, str] = ("dt", "h", "m"),
    day_fmt: str = DAY_DASHED,
) -> DataFrame:
    """Add zero-padded day, hour and minute strings of ``ts`` (null when ``ts`` is)."""
    day, hour, minute = names
    return (
        df.withColumn(day, F.date_format(F.col(ts), day_fmt))
        .withColumn(hour, F.date_format(F.col(ts), "HH"))
        .withColumn(minute, F.date_format(F.col(ts), "mm"))
    )


def partition_start(template: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Fill a template such as ``'$dt $h:$m:00'`` from partition columns and parse it.

    Each ``$name`` refers to the column ``name``.  Values that do not form a
    valid time give null.
    """
    pieces: list[Column] = []
    pos = 0
    for match in re.finditer(r"\$([A-Za-z_][A-Za-z0-9_]*)", template):
        if match.start() > pos:
            pieces.append(F.lit(template[pos : match.start()]))
        pieces.append(F.col(match.group(1)).cast("string"))
        pos = match.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.try_to_timestamp(F.concat(*pieces), F.lit(fmt))


def with_processing_time(df: DataFrame, name: str = "proctime", clock: Column | None = None) -> DataFrame:
    """Add a processing-time column.

    Without ``clock`` it is ``current_timestamp()``, which Spark evaluates once
    per query (once per micro-batch on a stream); tests pass a literal.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def restamp_ingest_time(df: DataFrame, column: str = "create_time", clock: Column | str = "timestamp") -> DataFrame:
    """Overwrite ``column`` with an arrival clock.

    The default clock is the message's own broker timestamp, which stays the
    same when a batch is replayed, unlike the wall clock.
    """
    return df.withColumn(column, _col(clock))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
