"""Event-time tumbling windows, watermarks and late rows.

Batch and streaming share the window expressions.  For bounded input the
effect of a streaming watermark is reproduced exactly from arrival order:

* ``micro_batch_late_flags``: the watermark Spark applies to a micro-batch
  is the greatest event time of the batches two or more before it, less the
  delay.  Only a per-batch maximum (one row per batch) needs ordering; rows
  are joined back to it.
* ``ascending_watermark``: a watermark that follows every record is a prefix
  maximum over arrival order, computed over balanced range partitions of
  that order with the maximum of earlier ranges carried in, so no task
  holds more than one range whatever the data's skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefmt import timestamp_label
from tidepool.sources.orders import CSV_ORDERS_SUBQUERY


# DuckDB statements of the watermark replays over the valid CSV orders.
ARRIVAL_ORDER_WATERMARK_SQL = """
WITH r AS (SELECT * FROM {valid} WHERE create_time IS NOT NULL),
wm AS (
    SELECT *, MAX(create_time) OVER (
        ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS wm
    FROM r
)
"""
MINUTE_TOTALS_UNDER_ASCENDING_WATERMARK_SQL = ARRIVAL_ORDER_WATERMARK_SQL + """
SELECT window_start, COUNT(*) FILTER (WHERE NOT late)::BIGINT AS orders,
       SUM(amount) FILTER (WHERE NOT late) AS amount, COUNT(*) FILTER (WHERE late)::BIGINT AS dropped
FROM (
    SELECT date_trunc('minute', create_time) AS window_start, amount,
           coalesce(date_trunc('minute', create_time) + INTERVAL 1 MINUTE <= wm, false) AS late
    FROM wm
) GROUP BY window_start HAVING COUNT(*) FILTER (WHERE NOT late) > 0
"""
LATE_ROWS_PER_PARTITION_SQL = ARRIVAL_ORDER_WATERMARK_SQL + """
SELECT strftime(create_time, '%Y-%m-%d') AS dt, strftime(create_time, '%H') AS h, strftime(create_time, '%M') AS m,
       COUNT(*) FILTER (WHERE coalesce(date_trunc('minute', create_time) < wm, false))::BIGINT AS late_rows,
       COUNT(*)::BIGINT AS "rows"
FROM wm GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE coalesce(date_trunc('minute', create_time) < wm, false)) > 0
"""
HOURLY_TOTALS_WITH_MINUTE_BATCHES_SQL = """
WITH r AS (
    SELECT *, floor(epoch("timestamp") / 60) AS b FROM {valid} WHERE create_time IS NOT NULL
),
per AS (SELECT b, MAX(create_time) AS mx FROM r GROUP BY b),
th AS (
    SELECT b, MAX(mx) OVER (ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 3 SECOND AS wm
    FROM per
),
f AS (
    SELECT date_trunc('hour', create_time) AS window_start, amount,
           coalesce(date_trunc('hour', create_time) + INTERVAL 1 HOUR <= wm, false) AS late
    FROM r JOIN th USING (b)
)
SELECT window_start, COUNT(*) FILTER (WHERE NOT late)::BIGINT AS orders,
       SUM(amount) FILTER (WHERE NOT late) AS amount, COUNT(*) FILTER (WHERE late)::BIGINT AS dropped
FROM f GROUP BY window_start HAVING COUNT(*) FILTER (WHERE NOT late) > 0
"""
MINUTE_TOTALS_UNDER_ASCENDING_WATERMARK_SQL = MINUTE_TOTALS_UNDER_ASCENDING_WATERMARK_SQL.replace("{valid}", CSV_ORDERS_SUBQUERY)
LATE_ROWS_PER_PARTITION_SQL = LATE_ROWS_PER_PARTITION_SQL.replace("{valid}", CSV_ORDERS_SUBQUERY)
HOURLY_TOTALS_WITH_MINUTE_BATCHES_SQL = HOURLY_TOTALS_WITH_MINUTE_BATCHES_SQL.replace("{valid}", CSV_ORDERS_SUBQUERY)


def window_bounds(ts: str, size: str) -> tuple[Column, Column]:
    """Start and end of the tumbling window (aligned to the epoch) holding ``ts``."""
    w = F.window(F.col(ts), size)
    return w["start"], w["end"]


def tumble_totals(
    df: DataFrame,
    ts: str,
    size: str,
    value: str,
    *,
    count_name: str = "orders",
    value_name: str = "amount",
    distinct: dict[str, str] | None = None,
    approx: dict[str, str] | None = None,
    rsd: float = 0.01,
) -> DataFrame:
    """Rows, sum and optional distinct counts per tumbling window ``[start, start + size)``.

    ``distinct`` maps output name to column for exact distinct counts of
    non-null values; ``approx`` does the same with HyperLogLog++ at relative
    standard deviation ``rsd`` (state of a few kilobytes per window instead of
    every distinct value).  Rows with a null time are left out.
    """
    aggs = {count_name: F.count(F.lit(1)), value_name: F.sum(value)}
    for name, col in (distinct or {}).items():
        aggs[name] = F.count_distinct(F.col(col))
    for name, col in (approx or {}).items():
        aggs[name] = F.approx_count_distinct(F.col(col), rsd)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(F.col(ts), size).alias("_w"))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .select(F.col("_w.start").alias("window_start"), *aggs)
    )


def micro_batch_late_flags(rows: DataFrame, ts: str, batch: str, size: str, delay_seconds: float) -> DataFrame:
    """Flag rows a micro-batch stream with a watermark would drop.

    ``batch`` numbers the micro-batches (gaps are empty batches).  With M(k)
    the greatest ``ts`` over batches up to k, a row of batch k is dropped
    when its window end is at or before M(k - 2) less the delay.  Adds
    ``window_start`` and the boolean ``late``.
    """
    per_batch = rows.groupBy(batch).agg(F.max(ts).alias("_mx"))
    # One row per batch: bounded by the number of batches, not by the data.
    frame = Window.orderBy(F.col(batch)).rangeBetween(Window.unboundedPreceding, -2)
    thresholds = per_batch.select(
        batch,
        (F.max("_mx").over(frame) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_wm"),
    )
    start, end = window_bounds(ts, size)
    return (
        rows.join(thresholds, batch, "left")
        .withColumn("window_start", start)
        .withColumn("late", F.coalesce(end <= F.col("_wm"), F.lit(False)))
        .drop("_wm")
    )


def late_window_totals(flagged: DataFrame, value: str, *, count_name: str = "orders", value_name: str = "amount") -> DataFrame:
    """Per window: kept rows, sum over kept rows and dropped rows; windows with no kept row are absent."""
    kept = ~F.col("late")
    return (
        flagged.groupBy("window_start")
        .agg(
            F.count_if(kept).alias(count_name),
            F.sum(F.when(kept, F.col(value))).alias(value_name),
            F.count_if(F.col("late")).alias("dropped"),
        )
        .where(F.col(count_name) > 0)
    )


def ascending_watermark(
    rows: DataFrame, ts: str, arrival: str, tiebreak: tuple[str, ...], ranges: int | None = None
) -> DataFrame:
    """Add ``_wm``: the greatest ``ts`` over all rows earlier in arrival order (null for the first).

    Arrival order is ``arrival`` then ``tiebreak`` (together unique), so the
    rows are range-partitioned on that order: sampled boundaries give ranges
    of similar size whatever the data, even when a third of all rows share
    one arrival second.  Inside a range a running maximum over the sorted
    rows gives the local part; the maximum of all earlier ranges (one row per
    range, a small ordered table) is carried in.

    Range boundaries come from sampling, so the ranged rows are checkpointed
    (to the session's checkpoint folder) once: both uses below then see the
    same ranges.  Pass only the columns needed downstream.
    """
    order = [F.col(arrival), *[F.col(c) for c in tiebreak]]
    spark = rows.sparkSession
    n = ranges or min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism
    )
    ranged = rows.repartitionByRange(n, *order).withColumn("_rp", F.spark_partition_id()).checkpoint()
    per_range = ranged.groupBy("_rp").agg(F.max(ts).alias("_rmax"))
    # One row per range: bounded by the number of ranges, not by the data.
    carry = per_range.select(
        "_rp",
        F.max("_rmax").over(Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inside = Window.partitionBy("_rp").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.max(ts).over(inside))
        .join(F.broadcast(carry), "_rp", "left")
        .withColumn("_wm", F.greatest("_carry", "_local"))
        .drop("_rp", "_carry", "_local")
    )


def ascending_minute_totals(orders: DataFrame, tiebreak: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Per event-time minute under a per-record watermark with no delay: kept rows, amount, dropped rows."""
    rows = orders.where(F.col("create_time").isNotNull()).select("timestamp", *tiebreak, "create_time", "amount")
    marked = ascending_watermark(rows, "create_time", "timestamp", tiebreak)
    start, end = window_bounds("create_time", "1 minute")
    flagged = marked.withColumn("window_start", start).withColumn(
        "late", F.coalesce(end <= F.col("_wm"), F.lit(False))
    )
    return late_window_totals(flagged, "amount")


def late_partition_rows(orders: DataFrame, delay_seconds: float = 0.0, tiebreak: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Per minute partition: rows arriving after the partition was due (start + delay < watermark)."""
    rows = orders.where(F.col("create_time").isNotNull()).select("timestamp", *tiebreak, "create_time")
    marked = ascending_watermark(rows, "create_time", "timestamp", tiebreak)
    start = F.date_trunc("minute", F.col("create_time"))
    late = F.coalesce(start + F.make_dt_interval(secs=F.lit(delay_seconds)) < F.col("_wm"), F.lit(False))
    return (
        marked.withColumn("_late", late)
        .groupBy(
            F.date_format("create_time", "yyyy-MM-dd").alias("dt"),
            F.date_format("create_time", "HH").alias("h"),
            F.date_format("create_time", "mm").alias("m"),
        )
        .agg(F.count_if("_late").alias("late_rows"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("late_rows") > 0)
    )


def basket_window_report(rows: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per window: start as ``yyyy-MM-dd HH:mm:ss.SSS`` text, rows, amount and exact distinct products."""
    totals = tumble_totals(
        rows, "ts", size, "amount",
        count_name="order_num", value_name="total_amount",
        distinct={"unique_products": "product"},
    )
    return totals.select(
        timestamp_label("window_start").alias("window_start"),
        "order_num",
        F.col("total_amount").cast("bigint").alias("total_amount"),
        "unique_products",
    )
