"""Telling whether two groups of rows are the same without sorting or joining them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_fingerprint(columns: Sequence[str]) -> Column:
    """An aggregate over rows that ignores their order and counts equal rows: their number and two sums of hashes."""
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return F.concat_ws(" ", F.count("*").cast("string"), *[s.cast("string") for s in sums])
