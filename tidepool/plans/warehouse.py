"""Warehouse tables partitioned by time, and partition publishing.

A load writes files into partition folders as soon as rows arrive, but a
*catalog reader* (``spark.table``) only sees partitions registered in the
catalog.  Publishing registers a partition once the event-time watermark has
passed its start plus a delay, and may also drop a ``_SUCCESS`` marker into
its folder for jobs that read files directly.  Only partition keys ever reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefmt import partition_start
from tidepool.plans import files

MINUTE_PARTITIONS = ("dt", "h", "m")
MINUTE_TEMPLATE = "$dt $h:$m:00"


def _sql_literal(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _props(properties: Mapping[str, str] | None) -> str:
    if not properties:
        return ""
    body = ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in properties.items())
    return f" TBLPROPERTIES ({body})"


def external_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str,
    partition_cols: Sequence[str] = MINUTE_PARTITIONS,
    fmt: str = "orc",
    properties: Mapping[str, str] | None = None,
) -> str:
    """Create (if absent) an external table over ``location``, partitioned by string columns.

    The publishing rules travel as table properties so readers can see them.
    Existing folders under ``location`` stay invisible until registered.
    """
    parts = ", ".join(f"{c} string" for c in partition_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {parts}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_sql_literal(location)}"
        + _props(properties)
    )
    return name


def managed_table(
    spark: SparkSession,
    database: str,
    name: str,
    columns_ddl: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    replace: bool = False,
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> str:
    """Create the database if missing, then the partitioned table (dropped first only with ``replace``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = f"{database}.{name}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    parts = ", ".join(f"{c} string" for c in partition_cols)
    loc = f" LOCATION {_sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} ({columns_ddl}, {parts}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(partition_cols)}){loc}" + _props(properties)
    )
    return full


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0].data_type


def register_partitions(
    spark: SparkSession,
    table: str,
    partitions: Iterable[Sequence[str]],
    partition_cols: Sequence[str] = MINUTE_PARTITIONS,
    batch_size: int = 200,
) -> int:
    """Add partitions to the catalog, ``batch_size`` per statement; idempotent."""
    specs = [
        "PARTITION (" + ", ".join(f"{c} = {_sql_literal(v)}" for c, v in zip(partition_cols, p)) + ")"
        for p in partitions
    ]
    for i in range(0, len(specs), batch_size):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs[i : i + batch_size]))
    return len(specs)


def catalog_partitions(spark: SparkSession, table: str, partition_cols: Sequence[str] = MINUTE_PARTITIONS) -> DataFrame:
    """The catalog's partition list as one column per partition key."""
    shown = spark.sql(f"SHOW PARTITIONS {table}")
    parts = F.split(F.col("partition"), "/")
    cols = [
        F.url_decode(F.substring_index(F.get(parts, i), "=", -1)).alias(c)
        for i, c in enumerate(partition_cols)
    ]
    return shown.select(*cols)


def partition_folder(location: str, values: Sequence[str], partition_cols: Sequence[str]) -> str:
    """The ``col=value/...`` folder of one partition under ``location``."""
    return location.rstrip("/") + "/" + "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))


def write_success_markers(
    spark: SparkSession,
    location: str,
    partitions: Iterable[Sequence[str]],
    partition_cols: Sequence[str],
) -> int:
    """Drop an empty ``_SUCCESS`` file into each partition folder; writing again changes nothing."""
    return files.touch_many(
        spark, [partition_folder(location, p, partition_cols) + "/_SUCCESS" for p in partitions]
    )


def marked_partitions(spark: SparkSession, location: str, partition_cols: Sequence[str]) -> list[tuple[str, ...]]:
    """Partitions whose folder holds a ``_SUCCESS`` marker."""
    pattern = location.rstrip("/") + "/" + "/".join(f"{c}=*" for c in partition_cols) + "/_SUCCESS"
    out = []
    for path in files.glob(spark, pattern):
        segs = path.rstrip("/").split("/")[-1 - len(partition_cols) : -1]
        out.append(tuple(s.split("=", 1)[1] for s in segs))
    return out


def with_partition_start(parts: DataFrame, template: str = MINUTE_TEMPLATE) -> DataFrame:
    """Add ``partition_start``: the template filled from the partition values (null if invalid)."""
    return parts.withColumn("partition_start", partition_start(template))


def partitions_ready(parts: DataFrame, watermark, delay_seconds: float = 0.0) -> DataFrame:
    """Partitions due for publishing: ``watermark > partition_start + delay`` (equal is not due)."""
    wm = watermark if not isinstance(watermark, str) else F.to_timestamp(F.lit(watermark))
    due_at = F.col("partition_start") + F.make_dt_interval(secs=F.lit(float(delay_seconds)))
    return parts.where(wm > due_at)
