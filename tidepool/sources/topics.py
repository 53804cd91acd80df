"""Topic frames: the columns of Spark's Kafka source, from a broker or from files.

A *topic frame* has ``key, value, topic, partition, offset, timestamp``.  In
production it comes from ``readStream.format("kafka")``; here the same frames
can sit in Parquet, so one set of jobs serves both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.files import is_folder
from tidepool.schemas import FRAME_SCHEMA

LATEST = "latest"

# DuckDB statements of the same results over the frame tables (UTC session).
ORDER_CSV_MESSAGE_TEXT_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value
FROM order_messages WHERE topic = 'order_csv'
"""

ORDER_CSV_REPLAY_FROM_OFFSETS_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value
FROM order_messages
WHERE topic = 'order_csv'
  AND (("partition" = 0 AND "offset" >= 1000) OR ("partition" = 1 AND "offset" >= 0)
       OR "partition" NOT IN (0, 1))
"""

ORDER_JSON_REPLAY_FROM_TIME_SQL = """
WITH msgs AS (SELECT * FROM order_messages WHERE topic = 'order_json'),
starts AS (
    SELECT "partition", MIN("offset") AS s FROM msgs
    WHERE "timestamp" >= TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY "partition"
)
SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS value
FROM msgs m JOIN starts USING ("partition") WHERE m."offset" >= starts.s
"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH f AS (
    SELECT topic, "partition", "offset", "timestamp", value FROM order_messages
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value FROM changelog_messages
)
SELECT topic, "partition", COUNT(*)::BIGINT AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       (MAX("offset") - MIN("offset") + 1 - COUNT(*))::BIGINT AS gaps,
       MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts,
       COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM f GROUP BY ALL
"""


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of topic frames stored as Parquet (a file or a folder)."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder of files, each one arrival, or a single file.

    The file source lists folders, so a single file is read through its folder
    with a name filter.  The table's own file system says which of the two it is.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def stream_frames(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of topic frames.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets`` ...) this is Spark's Kafka source.  Otherwise ``path``
    is Parquet frames: a folder of files, each file one arrival, or a single
    file.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(*[c.split(" ")[0] for c in FRAME_SCHEMA.split(", ")])
    if path is None:
        raise ValueError("either a path or kafka options are required")
    return stream_parquet(spark, path, FRAME_SCHEMA, max_files_per_trigger)


def topic_text_scan(frames: DataFrame, topic: str = "order_csv") -> DataFrame:
    """Every message of one topic as UTF-8 text with its position and arrival time.

    Nothing is trimmed or parsed; a null value stays null.  The topic filter
    and the column selection reach the Parquet scan.
    """
    return frames.where(F.col("topic") == F.lit(topic)).select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )


def topic_replay_offsets(
    frames: DataFrame,
    topic: str = "order_csv",
    starts: Mapping[int, int | str] | None = None,
) -> DataFrame:
    """Replay a topic from per-partition starting offsets.

    ``starts`` maps partition to first offset, or to ``"latest"`` (no existing
    message).  Partitions absent from the map start at the earliest offset.
    The map becomes one filter expression, so the replay is a pushed-down scan.
    """
    starts = dict(starts if starts is not None else {0: 1000, 1: 0})
    keep = F.lit(True)
    for part, start in starts.items():
        in_part = F.col("partition") == F.lit(int(part))
        if start == LATEST:
            keep = keep & ~in_part
        else:
            keep = keep & (~in_part | (F.col("offset") >= F.lit(int(start))))
    return topic_text_scan(frames.where(keep), topic)


def topic_replay_timestamp(frames: DataFrame, topic: str = "order_json", start_time: str = "2025-06-02 00:00:00") -> DataFrame:
    """Replay each partition from its first offset whose timestamp is at or after ``start_time``.

    Offsets rise with time in a partition only on average, so the start is the
    smallest qualifying offset per partition (a small per-partition aggregate
    joined back), and every later offset of that partition is taken.
    """
    msgs = topic_text_scan(frames, topic)
    starts = (
        msgs.where(F.col("timestamp") >= F.to_timestamp(F.lit(start_time)))
        .groupBy("partition")
        .agg(F.min("offset").alias("_start"))
    )
    return (
        msgs.join(starts, "partition")
        .where(F.col("offset") >= F.col("_start"))
        .select("partition", "offset", "timestamp", "value")
    )


def topic_partition_offsets(*frames: DataFrame) -> DataFrame:
    """Per topic and partition: message count, offset range, gaps, time range, null values."""
    union = None
    for f in frames:
        part = f.select("topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("_null"))
        union = part if union is None else union.unionByName(part)
    return (
        union.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count_if(F.col("_null")).alias("null_values"),
        )
        .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
        .select(
            "topic", "partition", "messages", "min_offset", "max_offset", "gaps",
            "first_ts", "last_ts", "null_values",
        )
    )
