"""Mirrors of whole databases, compaction and repair, with stops between their steps. All rows are made up for the tests."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests import helpers
from tidepool import jobs
from tidepool.functions.fingerprint import rows_fingerprint
from tidepool.plans import compaction, database_mirror, files, repair, warehouse
from tidepool.schemas import TABLE_SCHEMAS

START = dt.datetime(2025, 6, 1)
TABLES = {("test", "team"): "team_id", ("staging", "team"): "team_id", ("test", "orders"): "id"}


def database_changes(count, seed=8):
    """Changes of three tables that share key values, and of one without a key field."""
    pick, rows = random.Random(seed), []
    for seq in range(count):
        db, name = pick.choice([*TABLES, ("test", "notes")])
        field = TABLES.get((db, name), "n")

        def image():
            fields = {field: pick.choice([1, 2, 3, 7]), "text": f"{db} {seq}", "tags": [seq]}
            return pick.choice([None, json.dumps({"text": "no key"})]) if pick.random() < 0.1 else json.dumps(fields)

        op = pick.choice("rcuuud")
        rows.append((seq, db, name, op, START + dt.timedelta(minutes=seq), image() if op in "ud" else None, image() if op in "rcu" else None))
        if pick.random() < 0.1:
            rows.append((*rows[-1][:4], START + dt.timedelta(days=1), *rows[-1][5:]))
    return rows


def replayed(rows):
    names = ["seq", "source_db", "source_table", "op", "captured_at", "before", "after"]
    changes = [dict(zip(names, row)) for row in rows]
    return {
        (db, name, str(key)): image
        for (db, name), field in TABLES.items()
        for key, image in helpers.replay(helpers.team_events(changes, db, name), field).items()
    }


def test_all_tables_are_mirrored_whatever_the_batches(spark, scratch):
    rows = database_changes(200)
    expected = replayed(rows)
    random.Random(1).shuffle(rows)
    mirror = database_mirror.DatabaseMirror(spark, f"{scratch}/m", TABLES, buckets=3)
    current = lambda: {(r.source_db, r.source_table, r.row_key): json.loads(r.image) for r in mirror.rows().collect()}
    batches = [spark.createDataFrame(part, TABLE_SCHEMAS["db_changes"]) for part in (rows[:90], rows[90:], [])]
    # A stop before the switch changes nothing, and the batch is then done again.
    write, files.write_json = files.write_json, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    try:
        with pytest.raises(RuntimeError):
            mirror(batches[0], 0)
    finally:
        files.write_json = write
    assert mirror.rows().isEmpty()
    for n, batch in enumerate(batches):
        mirror(batch, n)
    assert current() == expected
    state = mirror.state()
    mirror(batches[1], 1)
    assert mirror.state() == state and current() == expected
    assert {r.source_db for r in mirror.rows(("staging", "team")).collect()} == {"staging"}
    noted = {row[0] for row in rows if row[2] == "notes"}
    # An event delivered in two batches is reported in each.
    (report,) = mirror.left_out().collect()
    assert (report.source_db, report.source_table) == ("test", "notes") and len(noted) <= report.events <= len([r for r in rows if r[2] == "notes"])


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, scratch):
    mirror = database_mirror.DatabaseMirror(spark, f"{scratch}/m", TABLES, buckets=8)
    event = lambda seq, key: (seq, "test", "orders", "c", START, None, json.dumps({"id": key}))
    mirror(spark.createDataFrame([event(i, i) for i in range(100)], TABLE_SCHEMAS["db_changes"]), 0)
    before = mirror.state()["folders"]
    for n in range(1, 4):
        mirror(spark.createDataFrame([event(100 + n, 5)], TABLE_SCHEMAS["db_changes"]), n)
    after = mirror.state()["folders"]
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    assert mirror.rows().count() == 100


def test_database_sync_equals_a_replay(spark, odd):
    rows = [tuple(r.values()) for r in helpers.rows(f"{odd}/db_changes.parquet")]
    names = list(helpers.rows(f"{odd}/db_changes.parquet")[0])
    changes = [dict(zip(names, row)) for row in rows]
    expected = {
        (db, name, str(key)): image
        for (db, name), field in database_mirror.KEY_FIELDS.items()
        for key, image in helpers.replay(helpers.team_events(changes, db, name), field).items()
    }
    found = jobs.cdc_database_sync(spark, odd).collect()
    assert {(r.source_db, r.source_table, r.row_key): json.loads(r.image) for r in found} == expected and len(found) == len(expected)


@pytest.fixture()
def minutes(spark, scratch):
    """An order table with one file per minute and a function that adds rows to it."""
    name = "minutes_" + os.path.basename(scratch).replace("-", "_").lower()
    warehouse.external_table(spark, name, "id bigint, amount double", f"{scratch}/minutes")

    def add(*rows):
        data = spark.createDataFrame([(i, a, "2025-06-01", h, m) for i, a, h, m in rows], "id long, amount double, dt string, h string, m string")
        data.repartition("dt", "h", "m").write.mode("append").partitionBy("dt", "h", "m").orc(f"{scratch}/minutes")
        warehouse.register_partitions(spark, name, {("2025-06-01", h, m) for _, _, h, m in rows})
        spark.catalog.refreshTable(name)

    add((1, 1.0, "00", "01"), (1, 1.0, "00", "01"), (2, None, "00", "02"), (3, 2.0, "00", "03"), (4, 4.0, "01", "00"))
    return name, add


def held(df):
    return sorted((r.id, r.h, r.m) for r in df.collect())


@pytest.mark.parametrize("stop", ["_write", "write_json", "_publish", "drop_merged"])
def test_compaction_loses_and_doubles_nothing_wherever_it_stops(spark, scratch, minutes, monkeypatch, stop):
    name, add = minutes
    hours = compaction.HourCompaction(spark, name, f"{name}_hourly", f"{scratch}/hours")
    before = held(spark.table(name))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files if stop == "write_json" else hours, stop, stopped)
        with pytest.raises(RuntimeError):
            hours.run()
            hours.drop_merged()
    assert held(hours.rows()) == before
    hours.run()
    assert held(hours.rows()) == held(spark.table(hours.target)) == before
    assert hours.drop_merged() == 4 and spark.table(name).isEmpty()
    assert hours.run() == [] and held(hours.rows()) == before
    # A late row makes its minute appear again, with its old files; only the new one is merged.
    add((9, 1.0, "00", "01"))
    after = sorted([*before, (9, "00", "01")])
    assert held(hours.rows()) == after
    assert hours.run() == ["2025-06-01/00"]
    assert held(hours.rows()) == held(spark.table(hours.target)) == after


def test_compacted_orders_add_up(spark, small):
    report = jobs.order_table_compaction(spark, small).collect()
    valid = jobs.valid_csv_orders(spark, small).where("create_time is not null")
    hour = F.date_format("create_time", "yyyy-MM-dd/HH")
    expected = {r.hour: r for r in valid.groupBy(hour.alias("hour")).agg(F.count("*").alias("n"), F.sum("order_num").alias("q"), F.sum("amount").alias("a"), F.count_distinct(F.date_format("create_time", "mm")).alias("m")).collect()}
    assert {f"{r.dt}/{r.h}" for r in report} == set(expected)
    for row in report:
        own = expected[f"{row.dt}/{row.h}"]
        assert (row.orders, row.quantity, row.minutes) == (own.n, own.q, own.m) and row.amount == pytest.approx(own.a)
        assert 1 <= row.files <= row.minutes and (row.files < row.minutes or row.minutes == 1)


def test_only_damaged_partitions_are_repaired(spark, scratch, minutes):
    name, add = minutes
    given = spark.table(name).unionByName(spark.createDataFrame([(7, 1.0, "2025-06-01", "02", "00")], spark.table(name).schema))
    given.write.parquet(f"{scratch}/given")
    given = spark.read.schema(given.schema).parquet(f"{scratch}/given")
    # One row twice too often, one row of a minute that the source lacks, and one row lost.
    add((1, 1.0, "00", "01"), (1, 1.0, "00", "01"), (8, 1.0, "03", "00"))
    touched = lambda: {r.f: r.n for r in spark.table(name).groupBy(F.col("_metadata.file_path").alias("f")).agg(F.count("*").alias("n")).collect()}
    files_before = touched()
    report = repair.repair_table(spark, name, given, ["id", "amount"], f"{scratch}/one")
    found = {(r.h, r.m): tuple(r)[3:] for r in report.collect()}
    assert found == {("00", "01"): (4, 0, 2, 2), ("03", "00"): (1, 0, 1, 0), ("02", "00"): (0, 1, 0, 1)}
    assert held(spark.table(name)) == held(given)
    assert len(set(touched()) & set(files_before)) == 3
    assert repair.repair_table(spark, name, given, ["id", "amount"], f"{scratch}/two").isEmpty()


def test_fingerprints_count_equal_rows_and_tell_nulls_apart(spark):
    rows = {"a": [(1, None), (1, None)], "b": [(1, None)], "c": [(None, 1), (1, None)], "d": [(1, None), (None, 1)]}
    data = spark.createDataFrame([(k, *row) for k, own in rows.items() for row in own], "k string, x long, y long")
    same = {r.k: r.s for r in data.groupBy("k").agg(rows_fingerprint(["x", "y"]).alias("s")).collect()}
    assert same["c"] == same["d"] and len(set(same.values())) == 3


def test_replacing_partitions_computes_the_rows_once(spark, scratch):
    table = warehouse.external_table(spark, f"once_{os.path.basename(scratch).replace('-', '_')}", "id long", f"{scratch}/table")
    computed = spark.sparkContext.accumulator(0)

    def minute(value: int) -> str:
        computed.add(1)
        return f"{value % 3:02d}"

    rows = spark.range(30).select("id", F.lit("2025-06-01").alias("dt"), F.lit("00").alias("h"), F.udf(minute)("id").alias("m"))
    keys = repair.replace_partitions(spark, table, rows, warehouse.MINUTE_PARTITIONS)
    assert keys == {("2025-06-01", "00", m) for m in ("00", "01", "02")}
    assert computed.value == 30 and spark.table(table).count() == 30
