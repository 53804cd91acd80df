"""Catalog tables and named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def catalog_table_scan(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None, *, streaming: bool = False
) -> DataFrame:
    """Read a catalog table (only its registered partitions), as a batch or a stream.

    Selecting ``columns`` here lets the scan read only those columns.
    """
    df = spark.readStream.table(name) if streaming else spark.table(name)
    return df.select(*columns) if columns else df


def view_sql(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame (batch or streaming) as a temporary view under its keyword, then run ``sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
