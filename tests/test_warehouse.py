"""Warehouse loads: publishing gates visibility, and restarts neither lose nor repeat rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import helpers
from tidepool import jobs
from tidepool.plans import files, loads, warehouse
from tidepool.plans.sink import PartitionPublisher
from tidepool.sources import topics


def _write_frames(folder, batches):
    """One Parquet file of topic frames per batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
    ])
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"frames-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (3_000_000 + i, 3_000_000 + i))


def _order(i, minute, second=0, arrival_delay=1):
    # Made-up order messages, one per id.
    ct = dt.datetime(2025, 6, 1, 0, minute, second, tzinfo=dt.timezone.utc)
    value = f'{i},C000001,1,100,paid,1.5,555,{ct:%Y-%m-%d %H:%M:%S},"Road {i}, Unit 1",web'
    return {"key": b"100", "value": value.encode(), "topic": "order_csv", "partition": i % 2, "offset": i,
            "timestamp": ct + dt.timedelta(seconds=arrival_delay)}


def test_partitions_visible_only_when_due(spark, scratch):
    src = f"{scratch}/topic"
    _write_frames(src, [[_order(1, 0), _order(2, 1)], [_order(3, 3, 30)]])
    load = loads.order_load(
        spark, topics.stream_frames(spark, src, max_files_per_trigger=1), decode="csv",
        table="gate_orders", location=f"{scratch}/table", checkpoint=f"{scratch}/cp", final_flush=False,
    )
    seen = {(r.m, r.id) for r in spark.table("gate_orders").select("m", "id").collect()}
    # Watermark 00:03:30: minutes 00 and 01 are due; minute 03 started at 00:03:00 < W, so due too.
    assert seen == {("00", 1), ("01", 2), ("03", 3)}
    assert sorted(tuple(r) for r in warehouse.catalog_partitions(spark, "gate_orders").collect()) == [
        ("2025-06-01", "00", "00"), ("2025-06-01", "00", "01"), ("2025-06-01", "00", "03"),
    ]
    # Registering again adds nothing.
    warehouse.register_partitions(spark, "gate_orders", [("2025-06-01", "00", "00")])
    assert warehouse.catalog_partitions(spark, "gate_orders").count() == 3


def test_not_due_partition_hidden_until_flush(spark, scratch):
    src = f"{scratch}/topic"
    _write_frames(src, [[_order(1, 0), _order(2, 5, 0)]])
    load = loads.order_load(
        spark, topics.stream_frames(spark, src), decode="csv",
        table="hidden_orders", location=f"{scratch}/table", checkpoint=f"{scratch}/cp", final_flush=False,
    )
    # W = 00:05:00 equals the start of minute 05: not due (strictly greater is required).
    assert {r.id for r in spark.table("hidden_orders").collect()} == {1}
    load.sink.flush()
    assert {r.id for r in spark.table("hidden_orders").collect()} == {1, 2}


class Crash(RuntimeError):
    pass


def test_restart_after_crash_between_write_and_publish(spark, scratch):
    src = f"{scratch}/topic"
    batches = [[_order(i, i) for i in range(j * 3, j * 3 + 3)] for j in range(4)]
    _write_frames(src, batches)
    state = {"crashed": False}

    def write_then_crash(fn):
        def wrapped(batch, batch_id):
            if batch_id == 2 and not state["crashed"]:
                state["crashed"] = True
                fn.sink.write_batch(fn.prepare(batch)[0], batch_id)
                raise Crash("stopped between writing and publishing")
            return fn(batch, batch_id)

        return wrapped

    kw = dict(decode="csv", table="restart_orders", location=f"{scratch}/table", checkpoint=f"{scratch}/cp", by_arrival=True, delay_seconds=60.0)
    with pytest.raises(Exception):
        loads.order_load(spark, topics.stream_frames(spark, src, max_files_per_trigger=1), batch_wrapper=write_then_crash, **kw)
    loads.order_load(spark, topics.stream_frames(spark, src, max_files_per_trigger=1), **kw)
    got = sorted((r.src_partition, r.src_offset) for r in spark.table("restart_orders").collect())
    assert got == sorted((i % 2, i) for i in range(12))
    # A third start finds nothing new and changes nothing.
    loads.order_load(spark, topics.stream_frames(spark, src, max_files_per_trigger=1), **kw)
    assert spark.table("restart_orders").count() == 12


def test_typed_load_matches_decoded_rows(spark, odd):
    valid, _ = helpers.csv_orders(helpers.rows(f"{odd}/order_messages.parquet"))
    want = sorted((r["id"], r["create_time"]) for r in valid.values() if r["create_time"] is not None)
    got = jobs.typed_orders_to_warehouse(spark, odd).collect()
    assert sorted((r.id, r.create_time) for r in got) == want
    for r in got:
        assert (r.dt, r.h, r.m) == (r.create_time.strftime("%Y-%m-%d"), r.create_time.strftime("%H"), r.create_time.strftime("%M"))


def test_readback_sees_only_published(spark, odd):
    cut = dt.datetime(2025, 6, 2, 12)
    valid, _ = helpers.csv_orders(helpers.rows(f"{odd}/order_messages.parquet"))
    loaded = [r for r in valid.values() if r["create_time"] is not None and r["timestamp"] <= cut]
    w = max(r["create_time"] for r in loaded)
    want = sorted(r["id"] for r in loaded if r["create_time"].replace(second=0, microsecond=0) < w)
    got = sorted(r.id for r in jobs.catalog_table_readback(spark, odd).collect())
    assert got == want


def test_history_markers_and_rows(spark, odd):
    hist = jobs.cdc_to_history(spark, odd).collect()
    changelog = jobs.cdc_table_changelog(spark, odd).where(F.col("create_time").isNotNull()).count()
    assert len(hist) == changelog
    for r in hist:
        assert r.op == ("UPDATE" if r.op_code in ("-U", "+U") else "DELETE" if r.op_code == "-D" else "INSERT")
    marked = jobs.publish_success_markers(spark, odd).collect()
    assert marked and all(len(r.ts_date) == 8 for r in marked)


def test_partitioned_insert_one_folder_per_value(spark, small):
    out = jobs.partitioned_stream_insert(spark, small)
    assert out.count() == spark.read.parquet(f"{small}/user_events.parquet").count()
    per_file = out.withColumn("f", F.input_file_name()).groupBy("f").agg(F.countDistinct("dt", "h", "m").alias("n"))
    assert per_file.where("n > 1").count() == 0


def test_markers_are_single_files_and_other_files_keep_checksums(spark, scratch):
    parts = [("20250601", "00", f"{m:02d}") for m in range(3)]
    names = ("ts_date", "ts_hour", "ts_minute")
    for _ in range(2):
        warehouse.write_success_markers(spark, scratch, parts, names)
    for part in parts:
        assert os.listdir(warehouse.partition_folder(scratch, part, names)) == ["_SUCCESS"]
    assert sorted(warehouse.marked_partitions(spark, scratch, names)) == parts
    files.touch(spark, f"{scratch}/other")
    assert os.path.exists(f"{scratch}/.other.crc")


def test_first_load_does_not_search_an_empty_table(spark, scratch, monkeypatch):
    sink = PartitionPublisher(spark, f"{scratch}/table", f"{scratch}/state", "ts", ["id"], partition_cols=["m"], fmt="parquet")
    os.makedirs(f"{scratch}/table")
    searched = []
    monkeypatch.setattr(sink, "_missing_rows", lambda batch, touched: searched.append(touched) or batch)
    rows = spark.createDataFrame([(1, dt.datetime(2025, 6, 1), "00")], "id long, ts timestamp, m string")
    sink.write_batch(rows, 0)
    assert searched == [] and spark.read.parquet(f"{scratch}/table").count() == 1


def test_parquet_partitions_hold_no_checksum_files(spark, scratch):
    sink = PartitionPublisher(spark, f"{scratch}/table", f"{scratch}/state", "ts", ["id"], partition_cols=["m"], fmt="parquet")
    rows = spark.createDataFrame([(i, dt.datetime(2025, 6, 1), f"{i % 3:02d}") for i in range(9)], "id long, ts timestamp, m string")
    sink.write_batch(rows, 0)
    for m in range(3):
        assert [name.endswith(".parquet") for name in os.listdir(f"{scratch}/table/m={m:02d}")] == [True]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/table").collect()) == list(range(9))


def started_processes() -> int:
    with open("/proc/stat") as stat:
        return next(int(line.split()[1]) for line in stat if line.startswith("processes"))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_markers_on_a_local_disk_start_no_process_each(spark, scratch, scheme):
    parts = [("20250601", f"{h:02d}", f"{m:02d}") for h in range(10) for m in range(60)]
    names = ("ts_date", "ts_hour", "ts_minute")
    before = started_processes()
    assert warehouse.write_success_markers(spark, scheme + scratch, parts, names) == 600
    assert started_processes() - before < 600
    assert sorted(warehouse.marked_partitions(spark, scratch, names)) == parts
