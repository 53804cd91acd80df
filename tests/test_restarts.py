"""Loads over several micro-batches, folders of files and interrupted writes. All rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidepool import jobs
from tidepool.functions.jsontext import is_one_object
from tidepool.plans import files, history, mirror
from tidepool.plans.sink import PartitionPublisher
from tidepool.schemas import TABLE_SCHEMAS

T = dt.datetime(2025, 6, 1, 1)


def _image(i, minute, **changes):
    row = {"id": i, "commodity_id": "C1", "order_num": 1, "usercode": "u", "status": "new", "amount": 1.5,
           "phone_num": "5", "create_time": f"2025-06-01 00:{minute:02d}:00", "addr": "a", "order_flag": "web"} | changes
    return json.dumps({k: v for k, v in row.items() if v is not None})


def _event(seq, op, before, after):
    return (seq, "test", "orders", op, T, before, after)


@pytest.fixture()
def sink(spark, scratch):
    name = "mirror_" + os.path.basename(scratch).replace("-", "_").lower()
    table = mirror.mirror_table(spark, name, "orders", f"{scratch}/wh")
    made = mirror.MirrorSink(spark, table, f"{scratch}/work")
    made.apply = lambda n, *events: made(spark.createDataFrame(list(events), TABLE_SCHEMAS["db_changes"]), n)
    made.rows = lambda: sorted((r.id, r.m, r.status) for r in spark.table(table).collect())
    return made


def test_mirror_keeps_other_partitions_and_takes_events_in_any_order(sink):
    sink.apply(0, _event(5, "u", _image(1, 1), _image(1, 2, status="late")))
    sink.apply(1, _event(7, "c", None, _image(2, 3)))
    sink.apply(2)
    sink.apply(3, _event(3, "c", None, _image(3, 4)), _event(1, "c", None, _image(1, 1)))
    assert sink.rows() == [(1, "02", "late"), (2, "03", "new"), (3, "04", "new")]
    # A delete is not undone by an older event, and a before image may lack its time.
    sink.apply(4, _event(9, "d", _image(2, 3, create_time=None), None))
    sink.apply(5, _event(8, "u", _image(2, 3), _image(2, 6)))
    sink.apply(6, _event(10, "c", None, _image(3, 9)))
    assert sink.rows() == [(1, "02", "late"), (3, "09", "new")]


def test_mirror_goes_on_after_a_stop_in_the_overwrite(sink, spark):
    sink.apply(0, _event(1, "c", None, _image(1, 1)), _event(2, "c", None, _image(2, 1)))
    whole = sink._replace

    def stopped(stage, parts):
        spark.sql(f"ALTER TABLE {sink.table} DROP PARTITION (dt='2025-06-01', h='00', m='01')")
        raise RuntimeError("stopped")

    sink._replace = stopped
    events = [_event(3, "c", None, _image(3, 1))]
    with pytest.raises(RuntimeError):
        sink.apply(1, *events)
    sink._replace = whole
    sink.apply(1, *events)
    sink.apply(1, *events)
    assert [r[0] for r in sink.rows()] == [1, 2, 3]


def test_stream_jobs_read_a_folder_of_files(spark, odd, scratch):
    for name in ("user_events", "db_changes"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.partitioned_stream_insert, jobs.cdc_orders_to_mirror):
        one, many = job(spark, odd), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_history_keeps_late_captures_and_drops_repeats(spark, scratch):
    def team(seq, hour):
        return (seq, "test", "team", "c", dt.datetime(2025, 6, 1, hour), None, json.dumps({"team_id": seq, "team_name": "t", "create_time": "2025-06-01 00:00:00"}))

    for n, row in enumerate([team(1, 9), team(2, 12), team(3, 7), team(1, 13)]):
        spark.createDataFrame([row], TABLE_SCHEMAS["db_changes"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        events = spark.readStream.schema(TABLE_SCHEMAS["db_changes"]).parquet(f"{scratch}/in")
        history.publish_changelog(spark, events, f"{scratch}/topic", f"{scratch}/checkpoint")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/topic").collect()) == [1, 2, 3]


def test_messages_are_sent_in_change_order(spark):
    rows = [(f"k{i % 3}", i) for i in range(60)]
    sent = history.in_change_order(spark.createDataFrame(rows[::-1], "key string, offset long"))
    seen = {}
    for part, key, offset in sent.select(F.spark_partition_id(), "key", "offset").collect():
        last = seen.setdefault(key, [part, -1])
        assert part == last[0] and offset > last[1]
        last[1] = offset


def test_state_is_replaced_whole(spark, scratch):
    files.write_text(spark, f"{scratch}/state/1.json", "old")
    with open(f"{scratch}/state/1.json.part", "w") as half:
        half.write("{")
    assert files.read_text(spark, f"{scratch}/state/1.json") == "old"
    files.write_text(spark, f"{scratch}/state/1.json", "new")
    assert files.read_text(spark, f"{scratch}/state/1.json") == "new"


def test_thousands_of_split_partitions(spark, scratch):
    rows = spark.range(10_000).select(
        F.lit("d").alias("dt"), F.lit("0").alias("h"), (F.col("id") % 5000).cast("string").alias("m"), "id", F.timestamp_seconds("id").alias("at")
    )
    sink = PartitionPublisher(spark, f"{scratch}/t", f"{scratch}/s", "at", ["id"], rows_per_file=1)
    stats = [{"dt": "d", "h": "0", "m": str(m), "_n": 2} for m in range(5000)]
    laid = sink._layout(rows, stats)
    assert laid.columns == rows.columns and laid.count() == 10_000


@pytest.mark.parametrize("text, one", [
    ('{"id":1}', True), (' {"id":{"a":[1]}} ', True), ('{"id":1}xyz', False), ('{"id":2} {"id":3}', False), ('{"id":1},{"id":2}', False),
    ('{"id":1}] [{}', False), ('{"id":1}} {"a":{}', False), ("[1]", False), ("3", False), ("", False), ('{"id":', False), (None, False),
])
def test_one_json_object(spark, text, one):
    assert bool(spark.createDataFrame([(text,)], "t string").select(is_one_object(F.col("t"))).first()[0]) is one
