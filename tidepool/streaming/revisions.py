"""Minute totals that are published once event time has passed, and corrected for every late order.

The watermark follows each order: it is the greatest ``create_time`` so far.  The
order that lifts it past a minute's end publishes that minute's first revision,
and each order that comes later for the minute publishes the next one.  What a
micro-batch needs of the past is the watermark and one row per minute.  It writes
them beside its revisions and then replaces a small file, so batch boundaries,
replays and restarts don't show in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.windows import ascending_watermark
from tidepool.plans import files

REVISION_SCHEMA = "window_start timestamp, revision bigint, orders bigint, amount double, published_at timestamp"
MINUTE_SCHEMA = "window_start timestamp, revision bigint, orders bigint, amount double"


def _plus(one: Column, other: Column) -> Column:
    """A sum that ignores nulls and is null if both are."""
    return F.coalesce(one + other, one, other)


class MinuteRevisions:
    """``foreachBatch`` function over orders with ``timestamp``, ``partition``, ``offset``, ``create_time`` and ``amount``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.manifest = f"{location}/manifest.json"

    def state(self) -> dict:
        """Finished batches, and the watermark in microseconds."""
        return files.read_json(self.spark, self.manifest, {"batches": [], "watermark": None})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if state["batches"] and batch_id <= state["batches"][-1]:
            return
        orders = batch.where("create_time is not null").select("timestamp", "partition", "offset", "create_time", "amount")
        carried = F.lit(state["watermark"]).cast("bigint")
        rows = ascending_watermark(orders, "create_time", "timestamp", ("partition", "offset")).select(
            "*", F.date_trunc("minute", "create_time").alias("window_start"), F.greatest("_wm", F.timestamp_micros(carried)).alias("before")
        )
        late = F.coalesce(F.col("window_start") + F.expr("interval 1 minute") <= F.col("before"), F.lit(False))
        rows = rows.withColumn("late", late).persist()
        highest = rows.agg(F.max(F.unix_micros("create_time"))).first()[0]
        watermark = max((w for w in (highest, state["watermark"]) if w is not None), default=None)
        minutes = self._minutes(state).unionByName(
            rows.where("not late").groupBy("window_start").agg(F.lit(0).cast("bigint").alias("revision"), F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        )
        minutes = minutes.groupBy("window_start").agg(*[F.sum(name).alias(name) for name in ("revision", "orders", "amount")])
        closed = F.col("window_start") + F.expr("interval 1 minute") <= F.timestamp_micros(F.lit(watermark).cast("bigint"))
        first = (F.col("revision") == 0) & F.coalesce(closed, F.lit(False))
        published = self._closing_times(minutes.where(first), rows).select("window_start", F.lit(1).cast("bigint").alias("revision"), "orders", "amount", "published_at")
        minutes = minutes.withColumn("revision", F.when(first, 1).otherwise(F.col("revision")))
        arrival = Window.partitionBy("window_start").orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, 0)
        added = rows.where("late").select("window_start", F.col("timestamp").alias("published_at"), F.count("*").over(arrival).alias("n"), F.sum("amount").over(arrival).alias("more"))
        corrected = added.join(minutes, "window_start", "left").select(
            "window_start",
            (F.coalesce("revision", F.lit(0)) + F.col("n")).alias("revision"),
            (F.coalesce("orders", F.lit(0)) + F.col("n")).alias("orders"),
            _plus(F.col("amount"), F.col("more")).alias("amount"),
            "published_at",
        )
        path = f"{self.location}/revisions/batch={batch_id}"
        published.unionByName(corrected).write.mode("overwrite").parquet(path)
        # A minute's last revision holds all of its orders.
        newest = self.spark.read.schema(REVISION_SCHEMA).parquet(path).drop("published_at").unionByName(minutes)
        newest = newest.groupBy("window_start").agg(F.max_by(F.struct("revision", "orders", "amount"), F.struct("revision", "orders")).alias("m")).select("window_start", "m.*")
        newest.coalesce(1).write.mode("overwrite").parquet(f"{self.location}/minutes/batch={batch_id}")
        rows.unpersist()
        files.write_json(self.spark, self.manifest, {"batches": [*state["batches"], batch_id], "watermark": watermark})

    def _closing_times(self, minutes: DataFrame, rows: DataFrame) -> DataFrame:
        """Add ``published_at``: the arrival of the first order whose ``create_time`` lies past the minute.

        Only orders that lift the watermark into another minute can close one,
        so both sides have at most one row per minute.
        """
        lifts = rows.where(F.col("before").isNull() | (F.col("window_start") > F.date_trunc("minute", "before")))
        both = minutes.select("*", F.lit(None).cast("timestamp").alias("at")).unionByName(
            lifts.select("window_start", F.col("timestamp").alias("at")), allowMissingColumns=True
        )
        downwards = Window.orderBy(F.desc("window_start"), F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
        return both.withColumn("published_at", F.last("at", ignorenulls=True).over(downwards)).where("at is null")

    def _minutes(self, state: dict) -> DataFrame:
        if not state["batches"]:
            return self.spark.createDataFrame([], MINUTE_SCHEMA)
        return self.spark.read.schema(MINUTE_SCHEMA).parquet(f"{self.location}/minutes/batch={state['batches'][-1]}")

    def revisions(self, ended: bool = False) -> DataFrame:
        """All revisions so far; with ``ended``, the minutes that are still open get theirs without a time."""
        state = self.state()
        paths = [f"{self.location}/revisions/batch={own}" for own in state["batches"]]
        found = self.spark.read.schema(REVISION_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], REVISION_SCHEMA)
        if not ended:
            return found
        still_open = self._minutes(state).where("revision = 0")
        return found.unionByName(still_open.select("window_start", F.lit(1).cast("bigint").alias("revision"), "orders", "amount", F.lit(None).cast("timestamp").alias("published_at")))
