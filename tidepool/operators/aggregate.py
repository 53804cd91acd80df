"""Grouped aggregations.

All are ``groupBy().agg()`` with built-in aggregates, so Spark runs a
map-side partial aggregation before the shuffle: a hot key (one user holds a
tenth of the orders) contributes one partial row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefmt import time_partition_keys

# DuckDB statements of the same results over the tables registered as views
# under their own names (session time zone UTC); tests compare them.
WORD_FREQUENCY_SUM_SQL = """
SELECT word, SUM(frequency)::BIGINT AS frequency
FROM word_freq
GROUP BY word
"""

NON_NULL_AMOUNTS_PER_USER_SQL = """
SELECT user_id, COUNT(amount)::BIGINT AS amounts, COUNT(*)::BIGINT AS "rows"
FROM user_events
GROUP BY user_id
"""

AMOUNT_TOTAL_PER_USER_SQL = """
SELECT user_id, SUM(amount) AS total_amount, COUNT(*)::BIGINT AS events
FROM user_events
GROUP BY user_id
"""

AMOUNT_PER_USER_MINUTE_SQL = """
SELECT user_id, strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS h, strftime(ts, '%M') AS m,
       COUNT(*)::BIGINT AS events, SUM(amount) AS total_amount
FROM user_events
GROUP BY ALL
"""

EVENTS_PER_USER_DAY_SQL = """
SELECT user_id, strftime(ts, '%Y-%m-%d') AS day, COUNT(*)::BIGINT AS events
FROM user_events
GROUP BY ALL
"""

EVENTS_WITH_FIXED_CLOCK_SQL = """
SELECT user_id, amount, ts, TIMESTAMPTZ '2025-06-04 00:00:00+00' AS proctime FROM user_events
"""

CHANGE_EVENTS_PER_TABLE_OP_HOUR_SQL = """
WITH first AS (
    SELECT seq, source_db, source_table, op, captured_at,
           row_number() OVER (PARTITION BY seq ORDER BY captured_at, source_db, source_table, op) AS rn
    FROM db_changes
)
SELECT source_db, source_table, op, date_trunc('hour', captured_at) AS hour, COUNT(*)::BIGINT AS events
FROM first WHERE rn = 1
GROUP BY ALL
"""


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """``SUM(value) ... GROUP BY keys``: null when every value of a group is null."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def word_count(words: DataFrame) -> DataFrame:
    """Sum frequencies per exact word (case, spaces and null all distinct groups)."""
    return group_sum(words, ["word"], "frequency")


def group_count(df: DataFrame, keys: Sequence[str], value: str, name: str = "amounts") -> DataFrame:
    """Non-null values of ``value`` per key, with the group's row count."""
    return df.groupBy(*keys).agg(F.count(value).alias(name), F.count(F.lit(1)).alias("rows"))


def user_amount_totals(events: DataFrame) -> DataFrame:
    """Per user: sum of non-null amounts (null if none) and event count."""
    return events.groupBy("user_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("events")
    )


def channel_totals(orders: DataFrame, channel: str = "order_flag") -> DataFrame:
    """Per channel (exact text; nulls form one group): orders, quantity and amount."""
    return orders.groupBy(channel).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("order_num").cast("bigint")).alias("quantity"),
        F.sum("amount").alias("amount"),
    )


def channel_hourly_totals(orders: DataFrame, channel: str = "order_flag") -> DataFrame:
    """Per channel (exact text, nulls one group) and event-time hour: orders, quantity and amount."""
    return (
        orders.where(F.col("create_time").isNotNull())
        .groupBy(channel, F.window("create_time", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("order_num").cast("bigint")).alias("quantity"),
            F.sum("amount").alias("amount"),
        )
        .select(channel, "window_start", "orders", "quantity", "amount")
    )


def user_minute_amounts(events: DataFrame) -> DataFrame:
    """Per user and event-time minute: day/hour/minute strings, event count and amount total."""
    keyed = time_partition_keys(events, "ts")
    return keyed.groupBy("user_id", "dt", "h", "m").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount")
    )


def cdc_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct change events per source table, operation and capture hour.

    A redelivered event counts once, at its earliest delivery: one aggregate
    per ``seq`` keeps the earliest copy's labels and time (copies collapse
    map-side before the shuffle), a second counts per hour.
    """
    first = F.min_by(
        F.struct("source_db", "source_table", "op"), F.struct("captured_at", "source_db", "source_table", "op")
    )
    per_seq = changes.groupBy("seq").agg(first.alias("e"), F.min("captured_at").alias("captured_at"))
    return (
        per_seq.select("e.*", F.date_trunc("hour", "captured_at").alias("hour"))
        .groupBy("source_db", "source_table", "op", "hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def ingest_lag_report(orders: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per event-time minute: rows, greatest arrival lag in seconds and rows later than the bound."""
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("create_time"))) / F.lit(1_000_000.0)
    keyed = time_partition_keys(orders.where(F.col("create_time").isNotNull()), "create_time")
    return (
        keyed.withColumn("_lag", lag)
        .groupBy("dt", "h", "m")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > F.lit(late_after_seconds)).alias("late_rows"),
        )
    )


def commodity_sales(orders: DataFrame, commodities: DataFrame) -> DataFrame:
    """Per day and commodity: name, colour, orders, buyers, quantity, amount and the rank by amount.

    Users are counted after orders are summed per user, so no order is copied for
    the distinct count.  Orders of a commodity that has no row still count.
    """
    per_user = orders.groupBy(F.date_format("create_time", "yyyy-MM-dd").alias("dt"), "commodity_id", "usercode").agg(
        F.count("*").alias("orders"), F.sum(F.col("order_num").cast("bigint")).alias("quantity"), F.sum("amount").alias("amount")
    )
    sales = per_user.groupBy("dt", "commodity_id").agg(
        F.sum("orders").alias("orders"), F.count("usercode").alias("buyers"), F.sum("quantity").alias("quantity"), F.round(F.sum("amount"), 2).alias("amount")
    )
    ranked = sales.withColumn("sales_rank", F.rank().over(Window.partitionBy("dt").orderBy(F.desc_nulls_last("amount"))).cast("bigint"))
    names = commodities.select("commodity_id", "commodity_name", "commodity_colour")
    return ranked.join(names, "commodity_id", "left").select(
        "dt", "commodity_id", "commodity_name", "commodity_colour", "orders", "buyers", "quantity", "amount", "sales_rank"
    )
