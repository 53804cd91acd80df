"""A feed of uniform JSON orders made from all order topics, without re-sent messages.

A message is forwarded unless its order id was forwarded within the hour before.
Ids are kept on disk with the time of their last forwarded message, and only as
long as that hour lasts, so the state follows the traffic of one hour however
long the feed runs.  Each micro-batch writes its own folders; then a small file
that names them is replaced, which makes the batch count as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefmt import timestamp_label
from tidepool.plans import files
from tidepool.plans.loads import run_stream
from tidepool.schemas import ORDER_COLUMNS
from tidepool.sources.orders import decode_all_orders

PLACE = ["topic", "partition", "offset"]
FEED_SCHEMA = "topic string, partition int, offset bigint, key string, value string"
SEEN_SCHEMA = "id bigint, last timestamp"
_MESSAGES = "array<struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>>"
_KEPT = f"struct<last: timestamp, kept: {_MESSAGES}>"


def forwarded(messages: Column, last: Column, apart: Column) -> Column:
    """The last time and the messages kept from an ordered array: each more than ``apart`` after the one kept before."""

    def step(so_far: Column, message: Column) -> Column:
        due = so_far["last"].isNull() | (message["timestamp"] > so_far["last"] + apart)
        return F.when(due, F.struct(message["timestamp"].alias("last"), F.concat(so_far["kept"], F.array(message)).alias("kept")).cast(_KEPT)).otherwise(so_far)

    return F.aggregate(messages, F.struct(last.alias("last"), F.array().alias("kept")).cast(_KEPT), step)


class OrderFeed:
    """``foreachBatch`` function that forwards topic frames as JSON orders below ``location``.

    Messages count in the order of timestamp, topic, partition and offset;
    batches are expected in that order too.  Rejects are kept with their position
    and text.  Of one id, a batch's messages are compared in one place, as bare
    positions.
    """

    def __init__(self, spark: SparkSession, location: str, apart_seconds: int = 3600):
        self.spark, self.location, self.apart_seconds = spark, location, apart_seconds
        self.manifest = f"{location}/manifest.json"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = files.read_json(self.spark, self.manifest, {"batches": []})["batches"]
        if done and batch_id <= done[-1]:
            return
        apart = F.make_dt_interval(secs=F.lit(self.apart_seconds))
        seen = self._read("seen", done[-1:], SEEN_SCHEMA)
        rows = decode_all_orders(batch).persist()
        try:
            rejects = rows.where("reject is not null").select(*PLACE, "value", "reject")
            rejects.write.mode("overwrite").parquet(f"{self.location}/rejects/batch={batch_id}")
            valid = rows.where("reject is null")
            by_id = valid.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("timestamp", *PLACE))).alias("messages"))
            messages = F.coalesce("messages", F.array().cast(_MESSAGES))
            judged = by_id.join(seen, "id", "full").select("id", forwarded(messages, F.col("last"), apart).alias("f")).persist()
            kept = judged.select(F.explode("f.kept").alias("k")).select(*[f"k.{name}" for name in PLACE])
            fields = [timestamp_label(name).alias(name) if name == "create_time" else F.col(name) for name in ORDER_COLUMNS]
            value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
            sent = valid.join(kept, PLACE, "left_semi").select(*PLACE, F.col("usercode").alias("key"), value.alias("value"))
            sent.write.mode("overwrite").parquet(f"{self.location}/feed/batch={batch_id}")
            newest = F.lit(valid.agg(F.max(F.unix_micros("timestamp"))).first()[0]).cast("bigint")
            still = judged.select("id", "f.last").where(newest.isNull() | (F.col("last") + apart >= F.timestamp_micros(newest)))
            still.write.mode("overwrite").parquet(f"{self.location}/seen/batch={batch_id}")
            judged.unpersist()
        finally:
            rows.unpersist()
        files.write_json(self.spark, self.manifest, {"batches": [*done, batch_id]})

    def _read(self, name: str, batches: list[int], schema: str) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.location}/{name}/batch={own}" for own in batches])

    def messages(self) -> DataFrame:
        """All forwarded messages: position of their source, ``key`` and JSON ``value``."""
        return self._read("feed", files.read_json(self.spark, self.manifest, {"batches": []})["batches"], FEED_SCHEMA)

    def remembered(self) -> DataFrame:
        """Ids whose hour has not passed yet."""
        return self._read("seen", files.read_json(self.spark, self.manifest, {"batches": []})["batches"][-1:], SEEN_SCHEMA)


def order_feed(spark: SparkSession, frames: DataFrame, location: str, checkpoint: str) -> OrderFeed:
    """Run the feed over a stream of topic frames."""
    feed = OrderFeed(spark, location)
    run_stream(frames, feed, checkpoint)
    return feed
