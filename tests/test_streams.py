"""Stateful streams over several arrivals agree with their batch forms."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool import jobs
from tidepool.sources import orders, topics
from tidepool.streaming import queries as streaming


def _split_frames(src, folder, parts=5):
    """Cut a frame table into files by arrival time, oldest first."""
    table = pq.read_table(src).sort_by("timestamp")
    os.makedirs(folder)
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"frames-{i}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (5_000_000 + i, 5_000_000 + i))


def test_running_count_over_batches(spark, odd, scratch):
    _split_frames(f"{odd}/order_messages.parquet", f"{scratch}/in")
    stream = topics.stream_frames(spark, f"{scratch}/in", max_files_per_trigger=1)
    valid, _ = orders.split_rejects(orders.decode_json_orders(stream))
    got = streaming.running_count(spark, valid, ["order_flag"], f"{scratch}/updates", f"{scratch}/cp")
    batch_valid, _ = orders.split_rejects(orders.decode_json_orders(topics.read_frames(spark, f"{odd}/order_messages.parquet")))
    want = batch_valid.groupBy("order_flag").count().collect()
    assert sorted((r.order_flag or "", r.orders) for r in got.collect()) == sorted((r.order_flag or "", r["count"]) for r in want)
    # Several micro-batches ran and each emitted its updated counts.
    assert spark.read.parquet(f"{scratch}/updates").select("batch_id").distinct().count() == 5


def test_distinct_pairs_over_batches(spark, odd, scratch):
    _split_frames(f"{odd}/order_messages.parquet", f"{scratch}/in")
    stream = topics.stream_frames(spark, f"{scratch}/in", max_files_per_trigger=1)
    got = streaming.stream_distinct(spark, orders.csv_orders(stream), ["usercode", "order_flag"], f"{scratch}/out", f"{scratch}/cp")
    rows = got.collect()
    assert len(rows) == len(set(tuple(r) for r in rows))
    want = jobs.valid_csv_orders(spark, odd).select("usercode", "order_flag").distinct().collect()
    assert sorted(tuple(map(str, r)) for r in rows) == sorted(tuple(map(str, r)) for r in want)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.1"])
def test_approx_users_within_bound(spark, data_root, which):
    folder = os.path.join(data_root, which)
    exact = {r.window_start: r.users for r in jobs.hourly_order_totals(spark, folder).collect()}
    for r in jobs.hourly_approx_users(spark, folder).collect():
        assert abs(r.approx_users - exact[r.window_start]) <= 0.05 * exact[r.window_start]


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_approx_products_within_bound(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = jobs.basket_rows(spark, folder).where("ts is not null")
    exact = {
        r.w: r.n
        for r in rows.groupBy(F.window("ts", "1 minute").start.alias("w")).agg(F.count_distinct("product").alias("n")).collect()
    }
    for r in jobs.approx_window_products(spark, folder).collect():
        e = exact[r.window_start]
        assert abs(r.approx_products - e) <= (1 if e < 20 else 0.05 * e)


def test_wide_order_as_stream_static_join(spark, odd, scratch):
    from tidepool.operators import enrich

    _split_frames(f"{odd}/order_messages.parquet", f"{scratch}/in", parts=3)
    users = spark.read.parquet(f"{odd}/users.parquet")
    goods = spark.read.parquet(f"{odd}/commodities.parquet")
    stream = orders.decode_csv_text_orders(topics.stream_frames(spark, f"{scratch}/in", max_files_per_trigger=1))
    wide = enrich.order_wide(stream, users, goods)
    q = (
        wide.writeStream.format("parquet").option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.read.schema(wide.schema).parquet(f"{scratch}/out")
    batch = enrich.order_wide(orders.decode_csv_text_orders(topics.read_frames(spark, f"{odd}/order_messages.parquet")), users, goods)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_view_sql_over_a_stream(spark, odd, scratch):
    from tidepool.sources import catalog

    _split_frames(f"{odd}/order_messages.parquet", f"{scratch}/in", parts=2)
    stream = topics.stream_frames(spark, f"{scratch}/in", max_files_per_trigger=1)
    out = catalog.view_sql(spark, "SELECT topic FROM order_frames WHERE value IS NOT NULL", order_frames=stream)
    assert out.isStreaming
    rows = streaming.running_count(spark, out, ["topic"], f"{scratch}/u", f"{scratch}/cp")
    frames = spark.read.parquet(f"{odd}/order_messages.parquet").where("value IS NOT NULL")
    want = {r.topic: r["count"] for r in frames.groupBy("topic").count().collect()}
    assert {r.topic: r.orders for r in rows.collect()} == want
