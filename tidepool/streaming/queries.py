"""Stateful streaming queries with checkpointed state.

Outputs land in files under a given folder so that a bounded run can be read
back as a table; on an unbounded stream the same queries keep running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery



def run_update_mode(
    agg: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in ``update`` mode, one output folder per micro-batch.

    Each micro-batch's updated rows replace any earlier attempt of the same
    batch, so a replay after a failure does not repeat them.  Every micro-batch
    writes files for each state partition, so a stream of many small batches
    should have few ``state_partitions`` (default: the session's number of
    shuffle partitions).  A restart keeps the number of the first start.
    """

    def fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        rows.parquet(f"{location}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    conf = agg.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    try:
        # The query copies the session's settings when it starts.
        conf.set("spark.sql.shuffle.partitions", str(state_partitions or usual))
        handle = writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)
    if trigger:
        handle.processAllAvailable()
        handle.stop()
    else:
        handle.awaitTermination()
    if handle.exception() is not None:
        raise RuntimeError(f"stream failed: {handle.exception()}")
    return handle


def latest_updates(spark: SparkSession, location: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last emitted values per key across the update folders (the current state)."""
    updates = spark.read.parquet(location)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def running_count(spark: SparkSession, rows: DataFrame, keys: Sequence[str], location: str, checkpoint: str, name: str = "orders", trigger: dict | None = None) -> DataFrame:
    """Running row count per key, emitted as updated counts each micro-batch.

    The counts live in the checkpointed state store (``update`` mode); the
    current state is the latest emitted count per key.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    run_update_mode(counts, location, checkpoint, trigger)
    return current_counts(spark, location, keys, name)


def current_counts(spark: SparkSession, location: str, keys: Sequence[str], name: str = "orders") -> DataFrame:
    """Latest emitted count per key from the update folders."""
    updates = spark.read.parquet(location)
    return updates.groupBy(*keys).agg(F.max_by(F.col(name), F.col("batch_id")).alias(name))


def stream_distinct(spark: SparkSession, rows: DataFrame, columns: Sequence[str], location: str, checkpoint: str, watermark: tuple[str, str] | None = None) -> DataFrame:
    """Emit each distinct value of ``columns`` once, in the first batch that holds it.

    The set of seen values is checkpointed state.  Without ``watermark`` it
    grows with the number of distinct values; with ``(ts, delay)`` duplicates
    are only removed within the watermark delay, which bounds the state.
    Output goes to a Parquet file sink (exactly once) and is read back.
    """
    sel = rows.select(*columns, *([watermark[0]] if watermark else []))
    if watermark:
        deduped = sel.withWatermark(*watermark).dropDuplicatesWithinWatermark(list(columns)).select(*columns)
    else:
        deduped = sel.dropDuplicates(list(columns))
    q = (
        deduped.writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")
    return spark.read.schema(deduped.schema).parquet(location)
