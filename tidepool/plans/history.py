"""Change history: changelog messages to a topic, then a labelled Parquet history.

Two streaming queries, as in a capture deployment:

1. captured table changes become changelog messages
   ``{"data": {...}, "op": CODE}`` keyed by ``{"team_id": N}`` and written to
   the changelog topic (Kafka, or here a Parquet stand-in written by Spark's
   exactly-once file sink).  Messages of one key go to one topic partition
   and their offsets follow change order.  The event's ``seq`` travels
   beside the value, as a Kafka header would carry it.
2. the topic is read back as append-only rows, each change is labelled
   (INSERT / UPDATE / DELETE, raw code kept), partitioned by the minute of
   the row's creation time and appended to the history table, whose
   partitions are published one minute after their start, with success
   markers.  Rows whose creation time does not parse are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.jsontext import STRICT_JSON, is_one_object
from tidepool.functions.codes import change_label
from tidepool.functions.timefmt import DAY_COMPACT, parse_event_time, time_partition_keys
from tidepool.plans import warehouse
from tidepool.plans.loads import publish_properties, quarantine, run_stream
from tidepool.plans.sink import PartitionPublisher
from tidepool.schemas import CHANGELOG_MESSAGE_SCHEMA, IMAGE_TIME_FORMAT, TEAM_COLUMNS, TEAM_IMAGE_SCHEMA
from tidepool.sources.changes import changelog_rows

HISTORY_PARTITIONS = ("ts_date", "ts_hour", "ts_minute")
HISTORY_TEMPLATE = "$ts_date $ts_hour:$ts_minute:00"
HISTORY_TEMPLATE_FORMAT = "yyyyMMdd HH:mm:ss"
HISTORY_DDL = (
    "team_id bigint, team_name string, create_time string, update_time string, op string, op_code string"
)
CHANGELOG_TOPIC = "team_changelog"
TOPIC_PARTITIONS = 3


def changelog_messages(
    rows: DataFrame,
    key_columns: list[str],
    data_columns: list[str],
    topic: str,
    topic_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Changelog rows (``op``, ``seq``, ``sub`` and the row's columns) as topic messages.

    ``key`` is the JSON object of ``key_columns``; ``value`` is
    ``{"data": {...}, "op": CODE}`` with every data column present (null
    where unknown).  Messages of one key share a topic partition and their
    offsets follow change order.
    """
    keys = [F.col(c) for c in key_columns]
    return rows.select(
        "seq",
        "op",
        *keys,
        F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("key"),
        F.to_json(
            F.struct(F.struct(*[F.col(c) for c in data_columns]).alias("data"), F.col("op").alias("op")),
            {"ignoreNullFields": "false"},
        ).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(*keys), F.lit(topic_partitions)).cast("int").alias("partition"),
        (F.col("seq") * 2 + F.col("sub")).alias("offset"),
        F.col("captured_at").alias("timestamp"),
    )


def in_change_order(messages: DataFrame) -> DataFrame:
    """Messages with each key's in one task, sorted by their ``offset``."""
    return messages.repartition("key").sortWithinPartitions("key", "offset")


def write_topic(messages: DataFrame, kafka: dict[str, str], checkpoint: str | None = None):
    """Send messages (``key``, ``value`` text) to a Kafka topic; a stream needs a checkpoint.

    ``kafka`` holds the sink options (``kafka.bootstrap.servers``, ``topic``).
    A bounded set of messages is sent in change order for each key.
    """
    if not messages.isStreaming:
        messages = in_change_order(messages)
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if out.isStreaming:
        writer = out.writeStream.format("kafka").option("checkpointLocation", checkpoint)
        for k, v in kafka.items():
            writer = writer.option(k, v)
        return writer.start()
    writer = out.write.format("kafka")
    for k, v in kafka.items():
        writer = writer.option(k, v)
    writer.save()
    return None


def team_changelog_messages(events: DataFrame, topic_partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Changelog messages of de-duplicated team change events.

    Columns: ``seq, op, team_id, key, value`` (JSON text) plus the frame
    columns ``topic, partition, offset, timestamp``.  All four data fields
    are present in the value, null where unknown.  The partition is a hash of
    the key; the offset ``2 * seq + half`` orders one key's messages by change.
    """
    rows = changelog_rows(events, TEAM_IMAGE_SCHEMA).select(
        "seq", "op", "sub", "captured_at", *[F.col(f"image.{c}").alias(c) for c in TEAM_COLUMNS]
    )
    return changelog_messages(rows, ["team_id"], TEAM_COLUMNS, CHANGELOG_TOPIC, topic_partitions)


def publish_changelog(spark: SparkSession, events: DataFrame, topic_location: str, checkpoint: str) -> None:
    """Query 1: captured team events (a stream) to changelog messages in the topic stand-in.

    A redelivered event (same seq) is dropped however late it comes, and an
    event captured long ago is kept.  The state is one log position per event.
    """
    deduped = events.dropDuplicates(["seq"])
    msgs = team_changelog_messages(deduped).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset", "timestamp", "seq",
    )
    q = (
        msgs.writeStream.format("parquet")
        .option("path", topic_location)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def decode_history_rows(msgs: DataFrame) -> DataFrame:
    """Changelog messages to history rows with a reject reason.

    Columns: the data fields (times as text), ``op`` label, ``op_code`` (raw),
    ``_created`` (parsed creation time), the partition keys and ``reject``.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(
        text, CHANGELOG_MESSAGE_SCHEMA + ", _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"} | STRICT_JSON,
    )
    keep = [c for c in msgs.columns if c not in ("key", "value")]
    rows = msgs.select(
        *keep,
        *[parsed["data"][c].alias(c) for c in TEAM_COLUMNS],
        parsed["op"].alias("op_code"),
        F.when(text.isNull(), F.lit("null value"))
        .when(parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_one_object(text), F.lit("malformed json"))
        .alias("_bad"),
    )
    created = parse_event_time(F.col("create_time"), IMAGE_TIME_FORMAT)
    rows = rows.withColumn("op", change_label("op_code")).withColumn("_created", created)
    rows = rows.withColumn(
        "reject",
        F.coalesce(F.col("_bad"), F.when(F.col("_created").isNull(), F.lit("bad create_time"))),
    ).drop("_bad")
    return time_partition_keys(rows, "_created", HISTORY_PARTITIONS, DAY_COMPACT)


def history_table(spark: SparkSession, database: str, name: str, extra_ddl: str, db_location: str) -> str:
    """The managed, minute-partitioned Parquet history table (database created if missing)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_location}'")
    return warehouse.managed_table(
        spark, database, name, f"{HISTORY_DDL}, {extra_ddl}", HISTORY_PARTITIONS,
        properties=publish_properties(HISTORY_TEMPLATE, 60.0, "metastore,success-file"),
    )


def history_load(
    spark: SparkSession,
    msgs: DataFrame,
    *,
    table: str,
    positions: list[str],
    carry: list[str],
    checkpoint: str,
    final_flush: bool = True,
    delay_seconds: float = 60.0,
) -> PartitionPublisher:
    """Query 2: changelog messages (a stream) into the history table, published with markers."""
    location = warehouse.table_location(spark, table)
    sink = PartitionPublisher(
        spark, location, f"{checkpoint}/publish", "_created", positions,
        partition_cols=HISTORY_PARTITIONS, fmt="parquet", table=table,
        template=HISTORY_TEMPLATE, template_format=HISTORY_TEMPLATE_FORMAT,
        delay_seconds=delay_seconds, markers=True,
    )
    decoded = decode_history_rows(msgs)
    rejects_at = f"{checkpoint}_rejects"

    def fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine(batch.where(F.col("reject").isNotNull()).drop(*HISTORY_PARTITIONS), rejects_at, batch_id)
            valid = batch.where(F.col("reject").isNull()).select(
                *TEAM_COLUMNS, "op", "op_code", *carry, "_created", *HISTORY_PARTITIONS
            )
            sink(valid, batch_id)
        finally:
            batch.unpersist()

    run_stream(decoded, fn, checkpoint)
    if final_flush:
        sink.flush()
    return sink
