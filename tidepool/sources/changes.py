"""Captured database change events: filtering, de-duplication and changelog rows.

An event is ``seq, source_db, source_table, op, captured_at, before, after``
with ``op`` one of ``r`` (snapshot read), ``c``, ``u``, ``d`` and JSON row
images.  ``seq`` is the log position and orders all changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import TEAM_IMAGE_SCHEMA

# DuckDB statements of the same results over ``db_changes`` (UTC session).
LISTED_TABLE_EVENTS_SQL = """
SELECT * FROM db_changes
WHERE source_db IN ('test')
  AND ((source_db = 'test' AND source_table = 'team') OR (source_db = 'test' AND source_table = 'orders'))
"""

FIRST_DELIVERY_PER_SEQ_SQL = """
SELECT seq, source_db, source_table, op, captured_at, "before", "after"
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY seq
        ORDER BY captured_at, op ASC NULLS FIRST, "before" ASC NULLS FIRST, "after" ASC NULLS FIRST
    ) AS rn
    FROM db_changes
) WHERE rn = 1
"""

TEAM_CHANGELOG_SQL = """
WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'team'
    ) WHERE rn = 1
),
rows AS (
    SELECT seq, '+I' AS op, "after" AS img FROM ev WHERE op IN ('r', 'c')
    UNION ALL SELECT seq, '-U', "before" FROM ev WHERE op = 'u'
    UNION ALL SELECT seq, '+U', "after" FROM ev WHERE op = 'u'
    UNION ALL SELECT seq, '-D', "before" FROM ev WHERE op = 'd'
)
SELECT CAST(img->>'team_id' AS BIGINT) AS team_id, img->>'team_name' AS team_name,
       try_strptime(img->>'create_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS create_time,
       try_strptime(img->>'update_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS update_time,
       op, seq
FROM rows
"""

TEAM_PARTITION_KEYS_SQL = """
SELECT seq, op, create_time, strftime(create_time, '%Y%m%d') AS ts_date,
       strftime(create_time, '%H') AS ts_hour, strftime(create_time, '%M') AS ts_minute
FROM (""" + TEAM_CHANGELOG_SQL + """)
"""

TEAM_CHANGES_PER_MINUTE_SQL = """
SELECT ts_date, ts_hour, ts_minute,
       CASE WHEN op IN ('-U', '+U') THEN 'UPDATE' WHEN op = '-D' THEN 'DELETE' ELSE 'INSERT' END AS op, COUNT(*)::BIGINT AS changes
FROM (""" + TEAM_PARTITION_KEYS_SQL + """) WHERE create_time IS NOT NULL GROUP BY ALL
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'orders'
    ) WHERE rn = 1 AND op = 'u' AND "before" IS NOT NULL AND "after" IS NOT NULL
)
SELECT "before"->>'status' AS from_status, "after"->>'status' AS to_status,
       COUNT(*)::BIGINT AS transitions, COUNT(DISTINCT CAST("after"->>'id' AS BIGINT))::BIGINT AS orders
FROM ev GROUP BY ALL
"""

CHANGE_COLUMNS = ["seq", "source_db", "source_table", "op", "captured_at", "before", "after"]

# Changelog codes (row kinds) and the order of the two halves of an update.
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def read_table_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC as the starting snapshot of a capture.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; without them it is one query.
    Connection settings come from the caller (never from code).
    """
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=dict(properties),
        )
    return spark.read.jdbc(url, table, properties=dict(properties))


def snapshot_events(snapshot: DataFrame, db: str, table: str, captured_at, first_seq: int = 0) -> DataFrame:
    """Rows of a table snapshot as ``r`` (snapshot read) events with JSON after images.

    The log positions are ``first_seq`` plus a per-row id, so they come before
    every change captured afterwards when ``first_seq`` is below the log's
    first position.
    """
    image = F.to_json(F.struct(*[F.col(c) for c in snapshot.columns]), {"ignoreNullFields": "false"})
    return snapshot.select(
        (F.lit(first_seq) + F.monotonically_increasing_id()).alias("seq"),
        F.lit(db).alias("source_db"),
        F.lit(table).alias("source_table"),
        F.lit("r").alias("op"),
        F.lit(captured_at).cast("timestamp").alias("captured_at"),
        F.lit(None).cast("string").alias("before"),
        image.alias("after"),
    )


def cdc_capture_filter(
    changes: DataFrame,
    tables: Sequence[str] = ("test.team", "test.orders"),
    databases: Sequence[str] | None = ("test",),
) -> DataFrame:
    """Keep events of the listed ``db.table`` names (and databases), compared exactly."""
    pairs = [t.split(".", 1) for t in tables]
    cond = F.lit(False)
    for db, table in pairs:
        cond = cond | ((F.col("source_db") == F.lit(db)) & (F.col("source_table") == F.lit(table)))
    if databases is not None:
        cond = cond & F.col("source_db").isin(list(databases))
    return changes.where(cond)


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One event per ``seq``: the earliest delivery.

    Ties on ``captured_at`` go to the smallest ``(op, before, after)`` with
    nulls first.  ``min_by`` over a struct key is a hash aggregate with a
    map-side partial step, so redelivered copies are collapsed before the
    shuffle and no sort is needed.
    """
    order = F.struct(
        F.col("captured_at"),
        F.col("op").isNotNull(), F.col("op"),
        F.col("before").isNotNull(), F.col("before"),
        F.col("after").isNotNull(), F.col("after"),
    )
    row = F.struct(*[F.col(c) for c in CHANGE_COLUMNS if c != "seq"])
    return (
        changes.groupBy("seq")
        .agg(F.min_by(row, order).alias("_e"))
        .select("seq", "_e.*")
    )


def table_events(changes: DataFrame, db: str, table: str) -> DataFrame:
    """De-duplicated events of one captured table."""
    return dedup_changes(
        changes.where((F.col("source_db") == F.lit(db)) & (F.col("source_table") == F.lit(table)))
    )


def changelog_rows(events: DataFrame, image_schema: str, carry: Sequence[Column | str] = ()) -> DataFrame:
    """Expand events into changelog rows ``seq, op, sub, image``.

    ``r`` and ``c`` give ``+I`` from the after image, ``u`` gives ``-U`` from
    the before image then ``+U`` from the after image (``sub`` 0 and 1), and
    ``d`` gives ``-D`` from the before image.  Sorting by ``(seq, sub)``
    gives change order.  ``carry`` adds columns of the event to each of its rows.
    """
    before = F.from_json(F.col("before"), image_schema)
    after = F.from_json(F.col("after"), image_schema)

    def entry(code: str, sub: int, image):
        return F.struct(F.lit(code).alias("op"), F.lit(sub).alias("sub"), image.alias("image"))

    rows = (
        F.when(F.col("op").isin("r", "c"), F.array(entry(INSERT, 0, after)))
        .when(F.col("op") == "u", F.array(entry(UPDATE_BEFORE, 0, before), entry(UPDATE_AFTER, 1, after)))
        .when(F.col("op") == "d", F.array(entry(DELETE, 0, before)))
        .otherwise(F.array().cast(f"array<struct<op:string,sub:int,image:struct<{_struct_fields(image_schema)}>>>"))
    )
    return events.select("seq", "captured_at", *carry, F.inline(rows))


def _struct_fields(ddl: str) -> str:
    return ",".join(":".join(part.strip().split(" ", 1)) for part in ddl.split(","))


def team_changelog_text(changes: DataFrame) -> DataFrame:
    """Team changelog rows with times as their original text: image fields, ``op``, ``seq``, ``sub``."""
    rows = changelog_rows(table_events(changes, "test", "team"), TEAM_IMAGE_SCHEMA)
    return rows.select(
        "image.team_id", "image.team_name", "image.create_time", "image.update_time",
        "op", "seq", "sub",
    )
