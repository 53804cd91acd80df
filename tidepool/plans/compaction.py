"""Merging a table's many small minute partitions into hour partitions.

Each run takes the files that no earlier run has merged, together with the hour
partitions that they belong to, writes these hours anew and compares them with
what was read.  Then a small file that names each hour's folder and the finished
runs is replaced.  Readers follow that file, so a run that stops before this
step has changed nothing for them, and one that stops after it has lost nothing.
Late rows are new files; the next run adds them to their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fingerprint import rows_fingerprint
from tidepool.plans import files, warehouse

HOUR = ["dt", "h"]
ROWS_PER_FILE = 2_000_000


class HourCompaction:
    """Hour partitions below ``location``, merged from the minute-partitioned ``table``.

    The compacted ORC table ``target`` is partitioned by ``dt`` and ``h`` and keeps
    ``m`` as a column.  No load may write to ``table`` while its merged partitions
    are dropped.
    """

    def __init__(self, spark: SparkSession, table: str, target: str, location: str, rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.table, self.target, self.location, self.rows_per_file = spark, table, target, location, rows_per_file
        self.manifest = f"{location}/manifest.json"
        fields = [f for f in spark.table(table).schema if f.name not in HOUR]
        self.ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.columns = [f.name for f in fields]

    def state(self) -> dict:
        """Finished runs, and the run that wrote each hour."""
        return files.read_json(self.spark, self.manifest, {"runs": 0, "hours": {}})

    def unmerged(self, state: dict | None = None) -> DataFrame:
        """Rows of the minute partitions whose files no finished run has merged, with their file."""
        rows = self.spark.table(self.table).select("*", F.col("_metadata.file_path").alias("_file"))
        done = [f"{self.location}/merged/run={run}" for run in range((state or self.state())["runs"])]
        return rows.join(self.spark.read.schema("_file string").parquet(*done), "_file", "left_anti") if done else rows

    def merged(self, state: dict | None = None, hours: list[str] | None = None) -> DataFrame:
        """Rows of the hour partitions, of all or of the given ones."""
        placed = (state or self.state())["hours"]
        runs = sorted({placed[hour] for hour in (placed if hours is None else hours) if hour in placed})
        none = self.spark.createDataFrame([], f"{self.ddl}, dt string, h string")
        for run in runs:
            path = f"{self.location}/rows/run={run}"
            own = [hour for hour, by in placed.items() if by == run and (hours is None or hour in hours)]
            rows = self.spark.read.schema(f"{self.ddl}, dt string, h string").orc(path)
            none = none.unionByName(rows.where(F.concat_ws("/", *HOUR).isin(own)))
        return none

    def rows(self) -> DataFrame:
        """All rows of the table, each once: hour partitions, and minute partitions where nothing is merged yet."""
        state = self.state()
        return self.merged(state).unionByName(self.unmerged(state).drop("_file"))

    def run(self) -> list[str]:
        """Merge what is new; returns the hours that were written."""
        state = self.state()
        fresh = self.unmerged(state)
        hours = [f"{r.dt}/{r.h}" for r in fresh.select(*HOUR).distinct().collect()]
        if hours:
            self._write(fresh, self.merged(state, hours), state["runs"])
            state = {"runs": state["runs"] + 1, "hours": state["hours"] | dict.fromkeys(hours, state["runs"])}
            files.write_json(self.spark, self.manifest, state)
        self._publish(state)
        return hours

    def _write(self, fresh: DataFrame, old: DataFrame, run: int) -> None:
        """Write the hours of ``fresh`` with the rows that they already held, and check them."""
        names = [*self.columns, *HOUR]
        rows = fresh.select(*names).unionByName(old.select(*names))
        same = rows_fingerprint(self.columns).alias("same")
        read = rows.groupBy(*HOUR).agg(same, F.count("*").alias("n"), F.count_distinct("m").alias("minutes")).collect()
        # Large hours are written by several tasks, but never into as many files as they have minutes.
        pieces = [(r.dt, r.h, max(1, min(-(-r.n // self.rows_per_file), r.minutes - 1))) for r in read]
        table = F.broadcast(self.spark.createDataFrame(pieces, "dt string, h string, _pieces int"))
        spread = rows.join(table, HOUR).withColumn("_piece", F.pmod(F.xxhash64(*self.columns), F.col("_pieces")))
        dealt = spread.repartition(sum(p[-1] for p in pieces), *HOUR, "_piece").sortWithinPartitions(*HOUR, "m").select(*names)
        path = f"{self.location}/rows/run={run}"
        dealt.write.mode("overwrite").partitionBy(*HOUR).orc(path)
        back = self.spark.read.schema(f"{self.ddl}, dt string, h string").orc(path)
        if {(r.dt, r.h): r.same for r in back.groupBy(*HOUR).agg(same).collect()} != {(r.dt, r.h): r.same for r in read}:
            raise RuntimeError(f"the rows written to {path} differ from those read; nothing was switched")
        fresh.select("_file").distinct().write.mode("overwrite").parquet(f"{self.location}/merged/run={run}")

    def _publish(self, state: dict) -> None:
        """Point the compacted table's partitions to the folders in use."""
        warehouse.external_table(self.spark, self.target, self.ddl, f"{self.location}/rows", HOUR)
        specs = [(*hour.split("/"), run) for hour, run in sorted(state["hours"].items())]
        parts = [f"PARTITION (dt = '{dt}', h = '{h}')" for dt, h, _ in specs]
        if parts:
            self.spark.sql(f"ALTER TABLE {self.target} DROP IF EXISTS {', '.join(parts)}")
            places = [f"{part} LOCATION '{self.location}/rows/run={run}/dt={dt}/h={h}'" for part, (dt, h, run) in zip(parts, specs)]
            self.spark.sql(f"ALTER TABLE {self.target} ADD {' '.join(places)}")

    def drop_merged(self, batch_size: int = 200) -> int:
        """Take minute partitions out of the source table's catalog once all of their files are merged; their files stay."""
        kept = self.unmerged().select("dt", "h", "m").distinct()
        gone = warehouse.catalog_partitions(self.spark, self.table).join(kept, ["dt", "h", "m"], "left_anti").collect()
        specs = [f"PARTITION (dt = '{r.dt}', h = '{r.h}', m = '{r.m}')" for r in gone]
        for i in range(0, len(specs), batch_size):
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {', '.join(specs[i : i + batch_size])}")
        return len(specs)


def hour_report(compacted: DataFrame) -> DataFrame:
    """Per hour of the compacted order table: minutes, orders, quantity, amount and data files."""
    rows = compacted.select("*", F.col("_metadata.file_path").alias("_file"))
    return rows.groupBy(*HOUR).agg(
        F.count_distinct("m").alias("minutes"),
        F.count("*").alias("orders"),
        F.sum(F.col("order_num").cast("bigint")).alias("quantity"),
        F.sum("amount").alias("amount"),
        F.count_distinct("_file").alias("files"),
    )
