"""Distinct counts over long windows from small stored summaries.

A summary of an hour holds its number of rows and a HyperLogLog sketch of a
column's values.  Sketches can be merged, so a day's distinct count needs the 24
summaries and no rows.  Each addition is a file of its own; rows that come late
only add to the summary of their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 14  # 2^14 registers: a standard error of 0.8 %, at most 16 KB an hour
SUMMARY_SCHEMA = "window_start timestamp, orders bigint, sketch binary"


def hourly_summaries(rows: DataFrame, time: str, value: str) -> DataFrame:
    """One summary for each hour of ``time``: ``window_start``, ``orders`` (all rows) and a sketch of the non-null values."""
    hour = F.date_trunc("hour", time).alias("window_start")
    return rows.where(F.col(time).isNotNull()).groupBy(hour).agg(F.count("*").alias("orders"), F.hll_sketch_agg(value, F.lit(PRECISION)).alias("sketch"))


class StoredSummaries:
    """Hourly summaries kept in a folder; several for one hour count together."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def add(self, rows: DataFrame, time: str, value: str, name: str) -> None:
        """Add the summaries of ``rows``; adding again under the same ``name`` replaces them."""
        hourly_summaries(rows, time, value).coalesce(1).write.mode("overwrite").parquet(f"{self.location}/part={name}")

    def read(self) -> DataFrame:
        """One summary per hour."""
        stored = self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.location}/part=*")
        return stored.groupBy("window_start").agg(F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch"))

    def over_hours(self, hours: int = 24) -> DataFrame:
        """For each stored hour, rows and about how many distinct values the ``hours`` that end with it hold."""
        stored = self.read()
        reached = stored.select(F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_later"), "*")
        reached = reached.withColumn("window_start", F.col("window_start") + F.make_dt_interval(hours="_later"))
        # Only hours that have rows of their own are reported.
        kept = reached.join(stored.select("window_start"), "window_start", "left_semi")
        merged = kept.groupBy("window_start").agg(F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch"))
        return merged.select("window_start", "orders", F.hll_sketch_estimate("sketch").alias("distinct"))
