"""A minute-partitioned ORC mirror holding the current state of a captured table.

A log beside the table keeps, for each micro-batch, the keys that it changed:
the position of the change, the new row and its partition.  Per micro-batch:

1. each key's last touch in the batch is compared with its last one in the
   log, so events may arrive in any order and any number of times;
2. the changed keys are added to the log;
3. the partitions that held these keys, by the log, and those that hold them now
   are read, rebuilt and staged; only they are overwritten, and those left empty
   are dropped.

A batch that was stopped goes on from the files that it had finished: its part
of the log, then the staged copy.  A finished batch changes nothing when it is
replayed.  The log is read for its narrow columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefmt import parse_event_time, time_partition_keys
from tidepool.operators.replay import touches
from tidepool.plans import files, warehouse
from tidepool.plans.loads import run_stream
from tidepool.schemas import IMAGE_TIME_FORMAT, ORDER_COLUMNS, ORDER_FIELDS, ORDER_IMAGE_SCHEMA

MIRROR_DDL = ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)
PARTS = list(warehouse.MINUTE_PARTITIONS)
OLD_SCHEMA = f"struct<{', '.join(f'{c}: string' for c in PARTS)}>"
ROW_SCHEMA = f"struct<{', '.join(f'{n}: {t}' for n, t in ORDER_FIELDS)}>"
LOG_SCHEMA = f"key bigint, position bigint, store boolean, row {ROW_SCHEMA}, {', '.join(f'{c} string' for c in PARTS)}, old {OLD_SCHEMA}"


def mirror_table(spark: SparkSession, database: str, name: str, db_location: str) -> str:
    """The managed ORC mirror table (database created if missing)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_location}'")
    return warehouse.managed_table(spark, database, name, MIRROR_DDL, PARTS, fmt="orc")


def _typed(image: str) -> list:
    return [
        (parse_event_time(F.col(f"{image}.{c}"), IMAGE_TIME_FORMAT) if c == "create_time" else F.col(f"{image}.{c}")).alias(c)
        for c in ORDER_COLUMNS
    ]


class MirrorSink:
    """``foreachBatch`` function keeping ``table`` equal to the replayed state of the events."""

    def __init__(self, spark: SparkSession, table: str, work: str, key: str = "id"):
        self.spark = spark
        self.table = table
        self.key = key
        self.log = f"{work}/log"
        self.stage = f"{work}/stage"
        self.done = f"{work}/done"

    def _logged(self, batch_id: int) -> DataFrame | None:
        """Each key's last change in the batches before ``batch_id``."""
        names = [n for n in files.list_names(self.spark, self.log) if n.isdigit() and int(n) < batch_id]
        if not names:
            return None
        log = self.spark.read.schema(LOG_SCHEMA).parquet(*[f"{self.log}/{n}" for n in names])
        last = F.max_by(F.struct("position", *PARTS), F.col("position")).alias("old")
        return log.groupBy("key").agg(last)

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's last touch of each key, where it is newer than the log's."""
        t = touches(batch, ORDER_IMAGE_SCHEMA, self.key).where(F.col("_key").isNotNull())
        position = F.col("seq") * 2 + F.col("sub")
        last = t.groupBy(F.col("_key").cast("bigint").alias("key")).agg(F.max_by(F.struct(position.alias("position"), "store", "image"), position).alias("new"))
        rows = last.select("key", "new.position", "new.store", F.struct(*_typed("new.image")).alias("row"))
        rows = time_partition_keys(rows.withColumn("_at", F.when(F.col("store"), F.col("row.create_time"))), "_at").drop("_at")
        logged = self._logged(batch_id)
        if logged is None:
            return rows.withColumn("old", F.lit(None).cast(OLD_SCHEMA))
        known = rows.join(logged, "key", "left")
        return known.where(F.col("old").isNull() | (F.col("position") > F.col("old.position"))).withColumn("old", F.struct(*[F.col(f"old.{c}") for c in PARTS]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = self.spark, f"{batch_id:020d}"
        if files.exists(spark, f"{self.done}/{name}"):
            return
        log, stage = f"{self.log}/{name}", f"{self.stage}/{name}"
        if not files.exists(spark, f"{log}/_SUCCESS"):
            self._changes(batch, batch_id).write.mode("overwrite").parquet(log)
        changes = spark.read.schema(LOG_SCHEMA).parquet(log)
        places = changes.select(*PARTS).union(changes.select(*[F.col(f"old.{c}") for c in PARTS]))
        parts = [tuple(r) for r in places.where(F.col(PARTS[0]).isNotNull()).distinct().collect()]
        if parts:
            if not files.exists(spark, f"{stage}/_SUCCESS"):
                self._rebuilt(changes, parts).write.mode("overwrite").orc(stage)
            self._replace(stage, parts)
        files.touch(spark, f"{self.done}/{name}")
        if parts:
            # The staged copy was made by this sink and is now in the table.
            files.remove_own(spark, stage)

    def _rebuilt(self, changes: DataFrame, parts: list[tuple]) -> DataFrame:
        """All rows that the given partitions hold after the changes."""
        current = self.spark.table(self.table)
        old = current.where(F.struct(*PARTS).isin([F.struct(*[F.lit(v) for v in p]) for p in parts]))
        kept = old.join(changes.select(F.col("key").alias(self.key)), self.key, "left_anti")
        new = changes.where(F.col(PARTS[0]).isNotNull()).select("row.*", *PARTS)
        return kept.select(*current.columns).unionByName(new.select(*current.columns))

    def _replace(self, stage: str, parts: list[tuple]) -> None:
        """Overwrite the partitions with their staged rows and drop those without any."""
        spark = self.spark
        staged = spark.read.schema(spark.table(self.table).schema).orc(stage)
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(mode)
        # Inserting into a table follows this setting; the writer's option of that name has no effect there.
        spark.conf.set(mode, "dynamic")
        try:
            staged.write.insertInto(self.table, overwrite=True)
        finally:
            spark.conf.set(mode, before)
        filled = {tuple(r) for r in staged.select(*PARTS).distinct().collect()}
        for p in set(parts) - filled:
            spec = ", ".join(f"{c} = '{v}'" for c, v in zip(PARTS, p))
            spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION ({spec})")


def mirror_load(spark: SparkSession, events: DataFrame, table: str, work: str, checkpoint: str) -> MirrorSink:
    """Run the mirror over a stream of captured events of one table."""
    sink = MirrorSink(spark, table, work)
    run_stream(events, sink, checkpoint)
    return sink
