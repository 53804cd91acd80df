"""Starting to capture a table that keeps changing.

The existing rows are read in chunks.  The log's position is noted before and
after a chunk is read, and for keys that changed in between the log decides, so
the chunk is the table's exact state at the later position.  From there on the
log carries the chunk's keys.  A finished chunk is kept with its position; after
a restart only the others are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.replay import touches
from tidepool.plans import files
from tidepool.sources.changes import changelog_rows


class SnapshotHandover:
    """Chunks of a table's existing rows, and the changelog that goes on from them.

    ``image_schema`` describes a row (times as text) and ``key`` its integer key.
    Chunk k holds the keys with remainder k by ``chunks``.
    """

    def __init__(self, spark: SparkSession, location: str, image_schema: str, key: str, chunks: int):
        self.spark, self.location, self.image_schema, self.key, self.chunks = spark, location, image_schema, key, chunks
        self.manifest = f"{location}/manifest.json"

    def marks(self) -> dict[int, int]:
        """The log position of each finished chunk."""
        return {int(chunk): mark for chunk, mark in files.read_json(self.spark, self.manifest, {}).items()}

    def chunk_of(self, key: Column) -> Column:
        return F.pmod(key, F.lit(self.chunks)).cast("int")

    def take(self, chunk: int, read: Callable[[int], DataFrame], position: Callable[[], int], log: Callable[[int, int], DataFrame]) -> None:
        """Read one chunk, unless that is done.

        ``read`` gives the chunk's rows, ``position`` the log's last position, and
        ``log`` the events after one position up to another, each once.
        """
        marks = self.marks()
        if chunk in marks:
            return
        before = position()
        rows, path = read(chunk).select(F.struct("*").alias("image")), f"{self.location}/read={chunk}"
        rows.write.mode("overwrite").parquet(path)
        after = position()
        rows = self.spark.read.schema(rows.schema).parquet(path)
        changed = touches(log(before, after), self.image_schema, self.key).where(self.chunk_of(F.col("_key")) == chunk)
        last = changed.groupBy("_key").agg(F.max_by(F.struct("store", "image"), F.struct("seq", "sub")).alias("last"))
        unchanged = rows.join(last, F.col(f"image.{self.key}") == F.col("_key"), "left_anti")
        exact = unchanged.select("image.*").unionByName(last.where("last.store").select("last.image.*"))
        exact.write.mode("overwrite").parquet(f"{self.location}/chunk={chunk}")
        files.write_json(self.spark, self.manifest, {str(own): mark for own, mark in (marks | {chunk: after}).items()})

    def changelog(self, events: DataFrame) -> DataFrame:
        """Existing rows as ``+I`` at their chunk's position, and all later images of ``events``; ``origin`` tells which.

        Applied by ``seq``, ``-U`` before ``+U``, this gives the table.
        """
        marks = self.marks()
        if missing := set(range(self.chunks)) - set(marks):
            raise RuntimeError(f"chunks {sorted(missing)} are not read yet")
        mark = F.element_at(F.create_map(*[F.lit(x) for pair in marks.items() for x in pair]), self.chunk_of(F.col(self.key))).cast("bigint")
        paths = [f"{self.location}/chunk={chunk}" for chunk in range(self.chunks)]
        existing = self.spark.read.schema(self.image_schema).parquet(*paths)
        later = changelog_rows(events, self.image_schema).select("image.*", "op", "seq", F.lit("log").alias("origin"))
        return existing.select("*", F.lit("+I").alias("op"), mark.alias("seq"), F.lit("snapshot").alias("origin")).unionByName(
            later.where(F.col("seq") > mark)
        )
