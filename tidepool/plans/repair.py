"""Finding the partitions of a table that differ from their source, and reloading only those.

Both sides are reduced to one fingerprint per partition, which ignores the order
of rows and counts equal ones.  Only partitions whose fingerprints differ are
compared row by row and written anew.  Each of them is replaced on its own, so a
repair that stops leaves some partitions for the next one to find.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fingerprint import rows_fingerprint
from tidepool.plans import files, warehouse
from tidepool.plans.warehouse import MINUTE_PARTITIONS


def differing_partitions(held: DataFrame, given: DataFrame, columns: Sequence[str], parts: Sequence[str] = MINUTE_PARTITIONS) -> DataFrame:
    """Partitions in which ``held`` and ``given`` don't have the same rows, compared by ``columns``."""
    same = rows_fingerprint(columns)
    both = held.groupBy(*parts).agg(same.alias("_held")).join(given.groupBy(*parts).agg(same.alias("_given")), list(parts), "full")
    return both.where(~F.col("_held").eqNullSafe(F.col("_given"))).select(*parts)


def row_differences(held: DataFrame, given: DataFrame, columns: Sequence[str], parts: Sequence[str] = MINUTE_PARTITIONS) -> DataFrame:
    """Per partition: ``rows_before`` (held), ``missing_rows`` and ``surplus_rows``; equal rows are counted."""
    sides = held.select(*parts, *columns, F.lit(1).alias("_held"), F.lit(0).alias("_given")).unionByName(
        given.select(*parts, *columns, F.lit(0).alias("_held"), F.lit(1).alias("_given"))
    )
    counted = sides.groupBy(*parts, *columns).agg(F.sum("_held").alias("_held"), F.sum("_given").alias("_given"))
    return counted.groupBy(*parts).agg(
        F.sum("_held").alias("rows_before"),
        F.sum(F.greatest(F.col("_given") - F.col("_held"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_held") - F.col("_given"), F.lit(0))).alias("surplus_rows"),
    )


def repair_table(spark: SparkSession, table: str, given: DataFrame, columns: Sequence[str], work: str, parts: Sequence[str] = MINUTE_PARTITIONS) -> DataFrame:
    """Make ``table`` hold exactly the rows of ``given``; returns one row per partition that was repaired.

    ``given`` has all columns of the table; rows are compared by ``columns``.
    ``work`` is a new folder for the report and the staged rows.  The report has
    the counts of ``row_differences`` and ``rows_after``, read from the table.
    """
    held = spark.table(table)
    report, stage = f"{work}/differences", f"{work}/stage"
    bad = differing_partitions(held, given, columns, parts)
    bad.write.parquet(f"{work}/partitions")
    bad = spark.read.schema(bad.schema).parquet(f"{work}/partitions")
    differences = row_differences(held.join(bad, list(parts), "left_semi"), given.join(bad, list(parts), "left_semi"), columns, parts)
    differences.write.parquet(report)
    found = spark.read.schema(differences.schema).parquet(report)
    keys = [tuple(r) for r in found.select(*parts).collect()]
    if keys:
        right = given.join(bad, list(parts), "left_semi").select(*held.columns)
        right.repartition(*parts).write.orc(stage)
        filled = replace_partitions(spark, table, spark.read.schema(held.schema).orc(stage), parts)
        drop_partitions(spark, table, sorted(set(keys) - filled), parts)
        # The staged copy was made above and is now in the table.
        files.remove_own(spark, stage)
    after = spark.table(table).join(bad, list(parts), "left_semi").groupBy(*parts).agg(F.count("*").alias("rows_after"))
    return found.join(after, list(parts), "left").select(*parts, "rows_before", "missing_rows", "surplus_rows", F.coalesce("rows_after", F.lit(0).cast("bigint")).alias("rows_after"))


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, parts: Sequence[str], fmt: str = "orc") -> set[tuple]:
    """Overwrite just the partitions that ``rows`` has, in the table's own folder, and register them; returns their keys.

    Inserting through the catalog would alter each partition on its own, which
    takes minutes for thousands of them.  The keys are noted while the rows are
    written, so ``rows`` is computed once.
    """
    written = Observation()
    found = F.to_json(F.collect_set(F.array(*[F.col(c).cast("string") for c in parts])))
    writer = rows.repartition(*parts).observe(written, found.alias("keys")).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts).format(fmt)
    writer.save(warehouse.table_location(spark, table))
    keys = {tuple(key) for key in json.loads(written.get["keys"])}
    warehouse.register_partitions(spark, table, sorted(keys), parts)
    spark.catalog.refreshTable(table)
    return keys


def drop_partitions(spark: SparkSession, table: str, keys: Sequence[tuple], parts: Sequence[str], batch_size: int = 200) -> None:
    """Take the given partitions out of the catalog; the files of an external table stay."""
    for i in range(0, len(keys), batch_size):
        specs = ", ".join("PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in zip(parts, key)) + ")" for key in keys[i : i + batch_size])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
