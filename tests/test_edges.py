"""Hand-made edge cases: late rows by batch, late rows for published partitions, mirror partitions."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidepool.operators import windows
from tidepool.plans import loads, mirror
from tidepool.schemas import DB_CHANGE_SCHEMA
from tidepool.sources import topics

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def test_one_batch_late_kept_two_batches_late_dropped(spark):
    # Made-up rows: (batch, event second, amount).
    rows = [
        (1, 10, 1.0),
        (2, 3700, 1.0),   # moves the maximum past the first hour
        (3, 20, 2.0),     # one batch after the jump: the watermark still lags, kept
        (4, 30, 4.0),     # two batches after: window [00:00, 01:00) has closed, dropped
        (4, 3800, None),  # null amount in an open window
    ]
    df = spark.createDataFrame(
        [(b, T0 + dt.timedelta(seconds=s), a) for b, s, a in rows], "batch int, ts timestamp, amount double"
    )
    flagged = windows.micro_batch_late_flags(df, "ts", "batch", "1 hour", 3.0)
    late = {(r.batch, r.ts.second + 60 * r.ts.minute + 3600 * r.ts.hour): r.late for r in flagged.collect()}
    assert late[(3, 20)] is False and late[(4, 30)] is True
    totals = {r.window_start: (r.orders, r.amount, r.dropped) for r in windows.late_window_totals(flagged, "amount").collect()}
    assert totals[T0] == (2, 3.0, 1)
    assert totals[T0 + dt.timedelta(hours=1)] == (2, 1.0, 0)


def _frames(folder, batches):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
    ])
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"f{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (7_000_000 + i, 7_000_000 + i))


def _msg(i, event, arrival):
    # Made-up CSV order message.
    v = f"{i},C1,1,u,paid,1.0,555,{event:%Y-%m-%d %H:%M:%S},addr,web".encode()
    return {"key": None, "value": v, "topic": "order_csv", "partition": 0, "offset": i,
            "timestamp": arrival.replace(tzinfo=dt.timezone.utc)}


def test_late_row_for_published_partition_is_visible(spark, scratch):
    midnight = dt.datetime(2025, 6, 2, 0, 0, 5)
    _frames(f"{scratch}/in", [
        [_msg(1, midnight, midnight), _msg(2, midnight + dt.timedelta(minutes=3), midnight + dt.timedelta(minutes=3))],
        [_msg(3, midnight + dt.timedelta(seconds=20), midnight + dt.timedelta(minutes=4))],
    ])
    loads.order_load(
        spark, topics.stream_frames(spark, f"{scratch}/in", max_files_per_trigger=1), decode="csv",
        table="late_rows", location=f"{scratch}/t", checkpoint=f"{scratch}/cp", final_flush=False,
    )
    rows = {(r.id, r.dt, r.h, r.m) for r in spark.table("late_rows").select("id", "dt", "h", "m").collect()}
    # Both partitions were published after the first batch (watermark 00:03:05 is past both
    # starts); the late row of the second batch joins the already published midnight partition.
    assert rows == {(1, "2025-06-02", "00", "00"), (2, "2025-06-02", "00", "03"), (3, "2025-06-02", "00", "00")}


def _order(i, minute, status="paid"):
    return json.dumps({
        "id": i, "commodity_id": "C1", "order_num": 1, "usercode": "u", "status": status, "amount": 1.5,
        "phone_num": "555", "create_time": f"2025-06-01 00:{minute:02d}:00", "addr": "a", "order_flag": "web",
    })


def test_mirror_moves_and_drops_partitions(spark, scratch):
    # Made-up captured order changes in two micro-batches.
    t = dt.datetime(2025, 6, 1, 1)
    first = [
        (1, "test", "orders", "c", t, None, _order(10, 1)),
        (2, "test", "orders", "c", t, None, _order(20, 2)),
        (3, "test", "orders", "c", t, None, _order(30, 2)),
    ]
    second = [
        (4, "test", "orders", "u", t, _order(10, 1), _order(10, 5, "shipped")),  # changes partition
        (5, "test", "orders", "d", t, _order(20, 2), None),
        (6, "test", "orders", "d", t, _order(30, 2), None),                      # last row of minute 02
        (2, "test", "orders", "c", t, None, _order(20, 2)),                      # repeated old event
    ]
    table = mirror.mirror_table(spark, "mirror_edge", "orders", f"{scratch}/wh")
    sink = mirror.MirrorSink(spark, table, f"{scratch}/work")
    sink(spark.createDataFrame(first, DB_CHANGE_SCHEMA), 0)
    assert sorted((r.id, r.m) for r in spark.table(table).collect()) == [(10, "01"), (20, "02"), (30, "02")]
    batch = spark.createDataFrame(second, DB_CHANGE_SCHEMA)
    sink(batch, 1)
    after = sorted((r.id, r.m, r.status) for r in spark.table(table).collect())
    assert after == [(10, "05", "shipped")]
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert parts == {"dt=2025-06-01/h=00/m=05"}
    sink(batch, 1)
    assert sorted((r.id, r.m, r.status) for r in spark.table(table).collect()) == after
