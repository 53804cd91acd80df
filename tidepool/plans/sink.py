"""A micro-batch sink that appends to time partitions and publishes them.

Used as ``writeStream.foreachBatch(sink)``.  Per micro-batch it:

1. reads only partition keys and the batch's greatest event time to the
   Spark driver (one small aggregate);
2. on the first batch after a (re)start, anti-joins the batch on its source
   position against the files of the partitions it touches, so a batch that
   was half written before a failure adds only its missing rows;
3. appends the rows with one ``partitionBy`` write.  Rows are first
   hash-partitioned on the partition keys into as many tasks as there are
   *pieces*: a partition holding more than ``rows_per_file`` rows is split
   into several pieces by a salt on the row position, so a hot minute is
   written by several tasks instead of one;
4. stores the watermark and the still-unpublished partitions beside the
   checkpoint, versioned by batch id;
5. publishes the partitions whose start plus delay lies before the
   watermark: registers them in the catalog in batched statements and/or
   writes ``_SUCCESS`` markers.  Both steps are idempotent, so a replay
   after a failure between writing and publishing simply repeats them.

``flush()`` publishes everything still pending once bounded input is done.
"""

from __future__ import annotations

import calendar
import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import files, warehouse

# On a local disk Hadoop starts a process for each file it creates, and its checksum file is one more.
# Parquet pages carry checksums of their own.
WRITE_OPTIONS = {
    "parquet": {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
}

_JAVA_TO_PY = [("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S")]


def _py_format(java_fmt: str) -> str:
    out = java_fmt
    for j, p in _JAVA_TO_PY:
        out = out.replace(j, p)
    return out


@dataclass
class PartitionPublisher:
    """``foreachBatch`` sink: append rows to time partitions of ``location`` and publish due partitions.

    ``event_col`` drives the watermark, ``position_cols`` identify a row on
    replay, ``table`` (if set) receives the partition registrations and
    ``markers`` adds ``_SUCCESS`` files.  State lives under ``state_dir``.
    """

    spark: SparkSession
    location: str
    state_dir: str
    event_col: str
    position_cols: Sequence[str]
    partition_cols: Sequence[str] = warehouse.MINUTE_PARTITIONS
    fmt: str = "orc"
    table: str | None = None
    template: str = warehouse.MINUTE_TEMPLATE
    template_format: str = "yyyy-MM-dd HH:mm:ss"
    delay_seconds: float = 0.0
    markers: bool = False
    rows_per_file: int = 2_000_000
    _started: bool = field(default=False, init=False)
    _last: tuple[int, dict] | None = field(default=None, init=False)

    # ---- state ----------------------------------------------------------------------

    def _state_path(self, batch_id: int) -> str:
        return f"{self.state_dir.rstrip('/')}/{batch_id:020d}.json"

    def _load_state(self, before: int | None = None) -> tuple[int | None, dict]:
        # After the first batch of a run the newest state is the one this
        # object wrote last; only a fresh start lists the state folder.
        if self._last is not None and (before is None or self._last[0] <= before):
            return self._last
        ids = sorted(int(n[:-5]) for n in files.list_names(self.spark, self.state_dir) if n.endswith(".json"))
        if before is not None:
            ids = [i for i in ids if i <= before]
        if not ids:
            return None, {"watermark": None, "pending": []}
        return ids[-1], json.loads(files.read_text(self.spark, self._state_path(ids[-1])))

    def _save_state(self, batch_id: int, state: dict) -> None:
        files.write_text(self.spark, self._state_path(batch_id), json.dumps(state, sort_keys=True))
        self._last = (batch_id, state)

    # ---- partition times ------------------------------------------------------------

    def _start_micros(self, values: Sequence[str]) -> int | None:
        text = self.template
        for c, v in sorted(zip(self.partition_cols, values), key=lambda cv: -len(cv[0])):
            text = text.replace(f"${c}", "" if v is None else str(v))
        try:
            parsed = time.strptime(text, _py_format(self.template_format))
        except ValueError:
            return None
        return calendar.timegm(parsed) * 1_000_000

    def due(self, pending: list[list[str]], watermark: int | None) -> list[list[str]]:
        """Pending partitions whose start plus delay lies strictly before the watermark."""
        if watermark is None:
            return []
        delay = int(self.delay_seconds * 1_000_000)
        out = []
        for p in pending:
            start = self._start_micros(p)
            if start is not None and watermark > start + delay:
                out.append(p)
        return out

    # ---- the batch ------------------------------------------------------------------

    def write_batch(self, batch: DataFrame, batch_id: int) -> dict:
        """Steps 1 to 4: write the batch's rows and store the new state; returns it."""
        done_id, done = self._load_state(batch_id)
        if done_id == batch_id:
            self._started = True
            return done
        prev = done
        stats = (
            batch.groupBy(*self.partition_cols)
            .agg(F.max(F.unix_micros(F.col(self.event_col))).alias("_mx"), F.count(F.lit(1)).alias("_n"))
            .collect()
        )
        touched = [[r[c] for c in self.partition_cols] for r in stats]
        batch_max = max((r["_mx"] for r in stats if r["_mx"] is not None), default=None)
        if touched:
            rows = batch
            if not self._started and files.list_names(self.spark, self.location):
                rows = self._missing_rows(batch, touched)
            (
                self._layout(rows, stats)
                .write.mode("append")
                .partitionBy(*self.partition_cols)
                .format(self.fmt)
                .options(**WRITE_OPTIONS.get(self.fmt, {}))
                .save(self.location)
            )
        self._started = True
        wm = prev["watermark"]
        if batch_max is not None:
            wm = batch_max if wm is None else max(wm, batch_max)
        pending = {tuple(p) for p in prev["pending"]} | {tuple(p) for p in touched}
        state = {"watermark": wm, "pending": sorted([list(p) for p in pending], key=lambda p: [str(x) for x in p])}
        self._save_state(batch_id, state)
        return state

    def _layout(self, rows: DataFrame, stats: list) -> DataFrame:
        """Hash-partition on the partition keys, splitting hot partitions by a position salt.

        The pieces of each hot partition come from a small table, one row per
        hot partition.  The number of tasks grows with the batch's rows.
        """
        pieces = [(*[r[c] for c in self.partition_cols], -(-r["_n"] // self.rows_per_file)) for r in stats]
        hot = [p for p in pieces if p[-1] > 1]
        total = sum(p[-1] for p in pieces)
        spread = min(total, 4 * self.spark.sparkContext.defaultParallelism)
        tasks = max(1, spread, 2 * sum(r["_n"] for r in stats) // self.rows_per_file)
        keys = [F.col(c) for c in self.partition_cols]
        if not hot:
            return rows.repartition(tasks, *keys)
        names = [f"_hot_{c}" for c in self.partition_cols]
        # Built in the batch's own session: a stream's batches have one.
        table = rows.sparkSession.createDataFrame(hot, ", ".join([*[f"{n} string" for n in names], "_pieces bigint"]))
        match = [F.col(c).cast("string").eqNullSafe(F.col(n)) for c, n in zip(self.partition_cols, names)]
        joined = rows.join(F.broadcast(table), match, "left")
        salt = F.pmod(F.xxhash64(*self.position_cols), F.coalesce("_pieces", F.lit(1)))
        return joined.withColumn("_salt", salt).repartition(tasks, *keys, "_salt").drop("_salt", "_pieces", *names)

    def _missing_rows(self, batch: DataFrame, touched: list[list[str]]) -> DataFrame:
        keys = ["/".join("" if v is None else str(v) for v in p) for p in touched]
        key_col = F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("")) for c in self.partition_cols])
        existing = (
            self.spark.read.schema(batch.schema)
            .format(self.fmt)
            .load(self.location)
            .where(key_col.isin(keys))
            .select(*self.position_cols)
        )
        return batch.join(existing, list(self.position_cols), "left_anti")

    def publish(self, batch_id: int, state: dict, everything: bool = False) -> list[list[str]]:
        """Step 5: publish due partitions (all pending with ``everything``)."""
        pending = [p for p in state["pending"] if all(v is not None for v in p)]
        ready = pending if everything else self.due(pending, state["watermark"])
        if ready:
            if self.table:
                warehouse.register_partitions(self.spark, self.table, ready, self.partition_cols)
            if self.markers:
                warehouse.write_success_markers(self.spark, self.location, ready, self.partition_cols)
            published = {tuple(p) for p in ready}
            state = dict(state, pending=[p for p in state["pending"] if tuple(p) not in published])
            self._save_state(batch_id, state)
        return ready

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.write_batch(batch, batch_id)
        self.publish(batch_id, state)

    def flush(self) -> list[list[str]]:
        """Publish every pending partition (end of bounded input)."""
        last_id, state = self._load_state()
        if last_id is None:
            return []
        return self.publish(last_id, state, everything=True)

    def watermark(self) -> int | None:
        """The stored watermark in microseconds since the epoch (None before any row)."""
        return self._load_state()[1]["watermark"]
