"""Column functions on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions import codes, timefmt
from tidepool.functions.named import register_date_format_function


def test_partition_start_template(spark):
    df = spark.createDataFrame(
        [("2025-06-01", "00", "00"), ("2025-06-01", "23", "59"), ("2025-02-30", "00", "00"), ("2025-06-01", "24", "00")],
        "dt string, h string, m string",
    )
    got = [r.s for r in df.select(timefmt.partition_start("$dt $h:$m:00").alias("s")).collect()]
    assert got == [dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1, 23, 59), None, None]


def test_time_partition_keys_midnight_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 2, 0, 0, 1),), (None,)], "ts timestamp")
    rows = timefmt.time_partition_keys(df, "ts", ("d", "h", "m"), timefmt.DAY_COMPACT).collect()
    assert (rows[0].d, rows[0].h, rows[0].m) == ("20250602", "00", "00")
    assert (rows[1].d, rows[1].h, rows[1].m) == (None, None, None)


def test_event_time_fractions(spark):
    df = spark.createDataFrame([("2025-06-01 00:00:01",), ("2025-06-01 00:00:01.5",), ("2025-06-01 00:00:01.123456",), ("2025-06-01T00:00:01",)], "s string")
    got = [r.t for r in df.select(timefmt.parse_event_time("s").alias("t")).collect()]
    base = dt.datetime(2025, 6, 1, 0, 0, 1)
    assert got == [base, base.replace(microsecond=500000), base.replace(microsecond=123456), None]
    label = df.limit(1).select(timefmt.timestamp_label(timefmt.parse_event_time("s")).alias("l")).first().l
    assert label == "2025-06-01 00:00:01.000"


def test_labels_and_flags(spark):
    df = spark.createDataFrame([("+I",), ("-U",), ("+U",), ("-D",), (None,), ("",), ("+X",), ("-d",)], "op string")
    rows = df.select("op", codes.change_label("op").alias("l"), codes.is_add("op").alias("a")).collect()
    assert [(r.l, r.a) for r in rows] == [
        ("INSERT", True), ("UPDATE", False), ("UPDATE", True), ("DELETE", False),
        ("INSERT", True), ("INSERT", True), ("INSERT", True), ("INSERT", True),
    ]


def test_named_function_in_sql(spark):
    name = register_date_format_function(spark)
    got = spark.sql(f"SELECT {name}(TIMESTAMP '2025-06-01 23:59:59', 'yyyyMMdd HH') AS v").first().v
    assert got == "20250601 23"


def test_processing_time_with_fixed_clock(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    clock = F.to_timestamp(F.lit("2025-06-04 00:00:00"))
    assert {r.p for r in timefmt.with_processing_time(df, "p", clock).collect()} == {dt.datetime(2025, 6, 4)}
