"""Current-state tables of all captured source tables, kept by one change stream.

Rows keep their JSON images, so source tables need no fixed schema.  Each source
table has folders of its own, one per hashed bucket of keys.  A micro-batch reads
only the buckets that hold its keys, merges its changes with them and writes them
anew; then one small file that names each bucket's folder is replaced, and all
buckets switch in one step.  A batch costs what its buckets hold, however many
batches came before.  Until the switch a stopped batch has changed nothing, and
after it a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import files
from tidepool.plans.loads import run_stream

# Each source table's key field, by database and table name.
KEY_FIELDS = {
    ("test", "team"): "team_id",
    ("staging", "team"): "team_id",
    ("test", "orders"): "id",
    ("test", "audit_log"): "log_id",
}
KEY = ["source_db", "source_table", "row_key"]
STATE_SCHEMA = "source_db string, source_table string, row_key string, last struct<seq: bigint, half: int, early: bigint, stores: boolean, image: string>"
LEFT_OUT_SCHEMA = "source_db string, source_table string, events bigint"


def first_deliveries(events: DataFrame) -> DataFrame:
    """One event per table and ``seq``: the earliest, then the one with the smallest op and images (nulls first)."""
    order = F.struct("captured_at", *[x for c in ("op", "before", "after") for x in (F.col(c).isNotNull(), F.col(c))])
    row = F.struct("op", "captured_at", "before", "after")
    return events.groupBy("source_db", "source_table", "seq").agg(F.min_by(row, order).alias("_e")).select("source_db", "source_table", "seq", "_e.*")


def last_changes(events: DataFrame, keys: Mapping[tuple[str, str], str]) -> DataFrame:
    """Per table and key, the last change that stored or removed it (``STATE_SCHEMA``).

    An image that is missing or lacks its key is skipped.
    """

    def half(number: int, stores: bool, image: str) -> Column:
        return F.struct(F.lit(number).alias("half"), F.lit(stores).alias("stores"), F.col(image).alias("image"))

    halves = (
        F.when(F.col("op").isin("r", "c"), F.array(half(0, True, "after")))
        .when(F.col("op") == "u", F.array(half(0, False, "before"), half(1, True, "after")))
        .when(F.col("op") == "d", F.array(half(0, False, "before")))
    )
    key = F.lit(None).cast("string")
    for (db, name), field in keys.items():
        key = F.when(_is_table(db, name), F.get_json_object("image", f"$['{field}']")).otherwise(key)
    # Of two deliveries of one change in different batches, the earlier one counts.
    last = F.struct("seq", "half", (-F.unix_micros("captured_at")).alias("early"), "stores", "image")
    rows = events.select("source_db", "source_table", "seq", "captured_at", F.inline(halves)).withColumn("row_key", key)
    return latest(rows.where(F.col("row_key").isNotNull()).select(*KEY, last.alias("last")))


def latest(changes: DataFrame) -> DataFrame:
    """The last change of each key."""
    return changes.groupBy(*KEY).agg(F.max_by("last", F.struct("last.seq", "last.half", "last.early")).alias("last"))


def _is_table(db: str, name: str) -> Column:
    return (F.col("source_db") == F.lit(db)) & (F.col("source_table") == F.lit(name))


class DatabaseMirror:
    """``foreachBatch`` function that keeps the current rows of all source tables with a key field below ``location``.

    ``keys`` names each table's key field.  Events of other tables are counted
    per batch (``left_out``).  ``buckets`` is fixed with the first batch; choose it
    so that a bucket of the largest table suits one task.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Mapping[tuple[str, str], str] = KEY_FIELDS, buckets: int = 16):
        self.spark, self.location, self.keys = spark, location, keys
        self.manifest = f"{location}/manifest.json"
        self.first = {"batch": -1, "buckets": buckets, "sources": [], "folders": {}}
        self.made: set[str] = set()

    def state(self) -> dict:
        """The last finished batch, the source tables by number, and each bucket's folder."""
        return files.read_json(self.spark, self.manifest, self.first)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if batch_id <= state["batch"]:
            return
        sources = state["sources"] + [list(name) for name in self.keys if list(name) not in state["sources"]]
        source, known = F.lit(None).cast("int"), F.lit(False)
        for number, (db, name) in enumerate(sources):
            source = F.when(_is_table(db, name), F.lit(number)).otherwise(source)
        for db, name in self.keys:
            known = known | _is_table(db, name)
        events = first_deliveries(batch)
        others = events.where(~known).groupBy("source_db", "source_table").agg(F.count("*").alias("events"))
        others.coalesce(1).write.mode("overwrite").parquet(f"{self.location}/left_out/batch={batch_id}")
        bucket = F.pmod(F.xxhash64(*KEY), F.lit(state["buckets"]))
        changes = last_changes(events.where(known), self.keys).withColumn("source", source).withColumn("bucket", bucket).persist()
        try:
            touched = [f"source={r.source}/bucket={r.bucket}" for r in changes.select("source", "bucket").distinct().collect()]
            if touched:
                self._rewrite(changes, [state["folders"][part] for part in touched if part in state["folders"]], batch_id, source, bucket)
        finally:
            changes.unpersist()
        replaced = [state["folders"].get(part) for part in touched]
        folders = state["folders"] | {part: f"batch={batch_id}/{part}" for part in touched}
        files.write_json(self.spark, self.manifest, state | {"batch": batch_id, "sources": sources, "folders": folders})
        for folder in self.made.intersection(replaced):
            # Written by this object earlier in this run, and no longer named by the manifest.
            files.remove_own(self.spark, f"{self.location}/{folder}")
        self.made = self.made.difference(replaced) | {f"batch={batch_id}/{part}" for part in touched}

    def _rewrite(self, changes: DataFrame, folders: list[str], batch_id: int, source: Column, bucket: Column) -> None:
        """Write the touched buckets with the changes applied."""
        rows = changes
        if folders:
            rows = rows.unionByName(self._read(folders).withColumn("source", source).withColumn("bucket", bucket))
        # Dealt by bucket, so each one is written by one task.
        merged = rows.repartition("source", "bucket").groupBy("source", "bucket", *KEY).agg(F.max_by("last", F.struct("last.seq", "last.half", "last.early")).alias("last"))
        merged.write.mode("overwrite").partitionBy("source", "bucket").parquet(f"{self.location}/batch={batch_id}")

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(STATE_SCHEMA)
        return reader.parquet(*[f"{self.location}/{folder}" for folder in folders])

    def rows(self, table: tuple[str, str] | None = None) -> DataFrame:
        """``source_db``, ``source_table``, ``row_key`` and ``image`` of all current rows, or of those of one source table."""
        state = self.state()
        parts = state["folders"].items()
        if table is not None:
            own = f"source={state['sources'].index(list(table))}/"
            parts = [(part, folder) for part, folder in parts if part.startswith(own)]
        folders = [folder for _, folder in sorted(parts)]
        current = self._read(folders) if folders else self.spark.createDataFrame([], STATE_SCHEMA)
        return current.where("last.stores").select(*KEY, "last.image")

    def left_out(self) -> DataFrame:
        """Events of each table that has no key field."""
        reports = files.glob(self.spark, f"{self.location}/left_out/batch=*")
        counts = self.spark.read.schema(LEFT_OUT_SCHEMA).parquet(*reports) if reports else self.spark.createDataFrame([], LEFT_OUT_SCHEMA)
        return counts.groupBy("source_db", "source_table").agg(F.sum("events").alias("events"))


def mirror_database(spark: SparkSession, events: DataFrame, location: str, checkpoint: str, keys: Mapping[tuple[str, str], str] = KEY_FIELDS) -> DatabaseMirror:
    """Run the mirror over a stream of captured events of all tables."""
    mirror = DatabaseMirror(spark, location, keys)
    run_stream(events, mirror, checkpoint)
    return mirror
