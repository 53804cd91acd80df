"""Streaming loads of orders and user events into minute-partitioned tables.

Each load is one Structured Streaming query: a topic-frame (or file) stream,
column decoding, then ``foreachBatch`` into a ``PartitionPublisher``.  Rejects
go to a quarantine folder, one sub-folder per micro-batch written with
``overwrite`` so that a replayed batch replaces rather than repeats them.
Bounded runs use ``availableNow`` and end with ``flush()`` unless asked not to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.timefmt import restamp_ingest_time, time_partition_keys
from tidepool.plans import warehouse
from tidepool.plans.sink import PartitionPublisher
from tidepool.schemas import ORDER_COLUMNS, ORDER_FIELDS
from tidepool.sources import orders
from tidepool.sources.catalog import catalog_table_scan

from tidepool.sources.orders import QUOTED_ORDERS_SQL, CSV_ORDERS_SUBQUERY

# DuckDB statements of what a reader of each loaded table sees (UTC session).
_MINUTE_KEYS = "strftime({t}, '%Y-%m-%d') AS dt, strftime({t}, '%H') AS h, strftime({t}, '%M') AS m"
TYPED_ORDER_TABLE_SQL = f"""
SELECT id, commodity_id, order_num, usercode, status, amount, phone_num, create_time, addr, order_flag,
       {_MINUTE_KEYS.format(t='create_time')}
FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL
"""
NARROW_ORDER_TABLE_SQL = f"""
SELECT usercode, order_flag, {_MINUTE_KEYS.format(t='create_time')} FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL
"""
RAW_ORDER_TABLE_SQL = f"""
WITH q AS (""" + QUOTED_ORDERS_SQL + """),
s AS (
    SELECT q.*, o."timestamp" AS arrival FROM q
    JOIN order_messages o ON o.topic = 'order_quoted' AND o."partition" = q."partition" AND o."offset" = q."offset"
)
SELECT id, commodity_id, order_num, usercode, status, amount, phone_num, arrival AS create_time, addr, order_flag,
       """ + _MINUTE_KEYS.format(t="arrival") + """
FROM s
"""
USER_AMOUNT_TABLE_SQL = f"""
SELECT user_id, amount AS order_amount, {_MINUTE_KEYS.format(t='ts')} FROM user_events
"""
USER_EVENT_PARTITIONS_SQL = f"""
SELECT user_id, amount, {_MINUTE_KEYS.format(t='ts')} FROM user_events
"""
_LOADED_BY_CUTOFF = f"""
WITH loaded AS (
    SELECT * FROM {CSV_ORDERS_SUBQUERY}
    WHERE create_time IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2025-06-02 12:00:00+00'
),
w AS (SELECT MAX(create_time) AS w FROM loaded)
"""
PUBLISHED_ORDER_PARTITIONS_SQL = _LOADED_BY_CUTOFF + f"""
SELECT DISTINCT {_MINUTE_KEYS.format(t='create_time')} FROM loaded, w WHERE w.w > date_trunc('minute', create_time)
"""
PUBLISHED_ORDER_ROWS_SQL = _LOADED_BY_CUTOFF + f"""
SELECT id, commodity_id, order_num, usercode, status, amount, phone_num, create_time, addr, order_flag,
       {_MINUTE_KEYS.format(t='create_time')}
FROM loaded, w WHERE w.w > date_trunc('minute', create_time)
"""
PARTITIONS_DUE_SQL = f"""
WITH parts AS (
    SELECT DISTINCT {_MINUTE_KEYS.format(t='create_time')}, date_trunc('minute', create_time) AS partition_start
    FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL
),
w AS (SELECT MAX(create_time) AS w FROM {CSV_ORDERS_SUBQUERY} WHERE "timestamp" <= TIMESTAMPTZ '2025-06-02 12:00:00+00')
SELECT dt, h, m, partition_start FROM parts, w WHERE w.w > partition_start
"""

ORDER_DDL = ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)
POSITION_DDL = "src_partition int, src_offset bigint"
POSITIONS = ["src_partition", "src_offset"]


def publish_properties(template: str, delay_seconds: float, policy: str) -> dict[str, str]:
    """Table properties that document how partitions are published."""
    return {
        "publish.partition-time.template": template,
        "publish.delay-seconds": str(delay_seconds),
        "publish.policy": policy,
    }


def run_stream(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``foreachBatch(batch_fn)`` with a checkpoint.

    With no ``trigger`` the query processes all available input and stops
    (``availableNow``).  With a trigger such as ``{"processingTime": "10
    seconds"}`` it runs until everything available is processed and is then
    stopped; a long-running deployment keeps the returned query running.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(**trigger).start()
        q.processAllAvailable()
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")
    return q


def quarantine(rejects: DataFrame, location: str, batch_id: int) -> None:
    """Write a batch's rejects to their own folder (replacing any earlier attempt).

    A batch without rejects writes nothing.  Callers pass a persisted batch,
    so the emptiness check does not decode the messages again.
    """
    if not rejects.isEmpty():
        rejects.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch_id={batch_id}")


@dataclass
class OrderLoad:
    """A running load's handles: the sink (for flush / watermark) and where things live."""

    sink: PartitionPublisher
    table: str | None
    location: str
    rejects: str
    checkpoint: str


def _order_batch_fn(prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame]], sink: PartitionPublisher, rejects_at: str):
    def fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid, rejected = prepare(batch)
            quarantine(rejected, rejects_at, batch_id)
            sink(valid, batch_id)
        finally:
            batch.unpersist()

    fn.sink = sink
    fn.prepare = prepare
    return fn


def order_load(
    spark: SparkSession,
    frames: DataFrame,
    *,
    decode: str,
    table: str,
    location: str,
    checkpoint: str,
    columns: Sequence[str] = ORDER_COLUMNS,
    until: str | None = None,
    final_flush: bool = True,
    restamp_arrival: bool = False,
    delay_seconds: float = 0.0,
    trigger: dict | None = None,
    by_arrival: bool = False,
    batch_wrapper: Callable | None = None,
) -> OrderLoad:
    """Load decoded orders into an external ORC table partitioned by ``dt, h, m``.

    ``decode`` is ``csv`` (typed CSV topic) or ``quoted`` (fully quoted topic).
    Partition values come from ``create_time``; with ``restamp_arrival`` it is
    first replaced by the message timestamp (arrival time, stable on replay).
    Rows whose partition time is null are rejects.  ``until`` stops loading at
    a message timestamp (a cut-off), and ``final_flush=False`` leaves
    partitions that are not yet due unpublished, as a still-running load would.
    With ``by_arrival`` the partitions and the watermark follow the message
    timestamp instead, so every valid message has a partition.
    ``batch_wrapper`` wraps the micro-batch function (for instrumentation).
    """
    event = "timestamp" if by_arrival else "create_time"
    decoder = {"csv": orders.decode_csv_orders, "quoted": orders.decode_quoted_orders}[decode]
    decoded = decoder(frames)
    if until is not None:
        decoded = decoded.where(F.col("timestamp") <= F.to_timestamp(F.lit(until)))
    warehouse.external_table(
        spark, table,
        ", ".join([f"{n} {t}" for n, t in ORDER_FIELDS if n in columns]) + ", " + POSITION_DDL,
        location,
        properties=publish_properties(warehouse.MINUTE_TEMPLATE, delay_seconds, "metastore"),
    )
    sink = PartitionPublisher(
        spark, location, f"{checkpoint}/publish", "_event", POSITIONS,
        table=table, delay_seconds=delay_seconds,
    )
    rejects_at = f"{checkpoint}_rejects"

    def prepare(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = restamp_ingest_time(batch, "create_time", "timestamp") if restamp_arrival else batch
        bad = F.col("reject").isNotNull() | F.col(event).isNull()
        valid = time_partition_keys(rows.where(~bad), event).select(
            *columns,
            F.col(event).alias("_event"),
            F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
            "dt", "h", "m",
        )
        rejected = batch.where(bad).select(
            "topic", "partition", "offset", "value",
            F.coalesce(F.col("reject"), F.lit(f"null {event}")).alias("reason"),
        )
        return valid, rejected

    fn = _order_batch_fn(prepare, sink, rejects_at)
    if batch_wrapper is not None:
        fn = batch_wrapper(fn)
    run_stream(decoded, fn, checkpoint, trigger)
    if final_flush:
        sink.flush()
    return OrderLoad(sink, table, location, rejects_at, checkpoint)


def typed_order_rows(frames: DataFrame) -> DataFrame:
    """What ``order_load`` writes for the CSV topic: valid orders with an event time, their position and minute partition."""
    rows = time_partition_keys(orders.csv_orders(frames).where(F.col("create_time").isNotNull()), "create_time")
    return rows.select(*ORDER_COLUMNS, F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "dt", "h", "m")


def read_table(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """What a catalog reader sees: only registered partitions."""
    return catalog_table_scan(spark, table, columns)


def user_amount_load(
    spark: SparkSession,
    events: DataFrame,
    *,
    table: str | None,
    location: str,
    checkpoint: str,
    fmt: str = "orc",
    amount_name: str = "order_amount",
    final_flush: bool = True,
) -> PartitionPublisher:
    """Load user amount events into a table partitioned by the minute of ``ts``.

    Rows keep their source file and row index as position, so a replayed
    micro-batch adds only what is missing.  With ``table`` set the partitions
    are published to that external table as event time passes; without it
    the files are the product (a plain partitioned insert).
    """
    if table is not None:
        warehouse.external_table(
            spark, table, f"user_id string, {amount_name} double, src_file string, src_row bigint", location, fmt=fmt,
            properties=publish_properties(warehouse.MINUTE_TEMPLATE, 0.0, "metastore"),
        )
    sink = PartitionPublisher(
        spark, location, f"{checkpoint}/publish", "ts", ["src_file", "src_row"], fmt=fmt, table=table
    )
    rows = events.select(
        "user_id",
        F.col("amount").alias(amount_name),
        "ts",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )
    rejects_at = f"{checkpoint}_rejects"

    def fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine(batch.where(F.col("ts").isNull()), rejects_at, batch_id)
            valid = time_partition_keys(batch.where(F.col("ts").isNotNull()), "ts").select(
                "user_id", amount_name, "src_file", "src_row", "ts", "dt", "h", "m"
            )
            sink(valid, batch_id)
        finally:
            batch.unpersist()

    run_stream(rows, fn, checkpoint)
    if final_flush:
        sink.flush()
    return sink
