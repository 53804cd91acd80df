"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  With one
more shard, a row either stays or moves into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import table

MULTIPLIER = 2862933555777941757  # of the generator that the published algorithm steps


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, all keys jumping forward together."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    while (moving := ahead < shards).any():
        shard = np.where(moving, ahead, shard)
        state = state * np.uint64(MULTIPLIER) + np.uint64(1)
        step = float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1)
        ahead = np.where(moving, ((shard + 1) * step).astype(np.int64), ahead)
    return shard


def shard_of(shards: int, *keys: str) -> Column:
    """The shard, from 0, of a row with these key columns; null keys count as one more value."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(), shards), dtype="int32")

    return place(F.xxhash64(*keys))


def with_slots(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Rows are numbered within small hashed parts of a shard; the parts' sizes,
    one row per shard and part, give each part its first number.  No shard has
    to fit in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = parted.groupBy(F.col(shard).alias("_shard"), F.col("_part").alias("_of")).count()
    before = Window.partitionBy("_shard").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy(*order)
    return (
        parted.withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
        .withColumn("slot", F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_row", "_shard", "_of", "_start")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of each document, keyed by ``doc_id``, and its shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1).  Rows with the same
    id share a shard and have different slots.
    """
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(shards, "doc_id").alias("shard"),
        shard_of(shards + 1, "doc_id").alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(*columns)
