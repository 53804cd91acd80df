"""Reducing repeated rows to one per key.

Each reduction is ``groupBy(key).agg(max_by/min_by(row, ordering))``: a hash
aggregate with a map-side partial step, so no sort, no window over a key and
no task ever holds a whole hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import ORDER_COLUMNS

# DuckDB statement of the same result over ``users``.
NEWEST_USER_VERSION_SQL = """
SELECT user_id, user_name, phone, email, grade, updated_at, versions
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY user_id)::BIGINT AS versions,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY updated_at DESC, user_name DESC NULLS LAST, phone DESC NULLS LAST,
                        email DESC NULLS LAST, grade DESC NULLS LAST
           ) AS rn
    FROM users
) WHERE rn = 1
"""

USER_COLUMNS = ["user_id", "user_name", "phone", "email", "grade", "updated_at"]


def _nulls_smallest(*cols: str) -> list[Column]:
    """Ordering fields where a null compares below every value."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNotNull(), F.col(c)]
    return out


def user_dimension_latest(users: DataFrame) -> DataFrame:
    """Newest row per user_id, with the number of versions.

    Newest is the greatest ``updated_at``; ties go to the greatest
    user_name, then phone, email and grade, nulls last.
    """
    order = F.struct(*_nulls_smallest("updated_at", "user_name", "phone", "email", "grade"))
    row = F.struct(*[F.col(c) for c in USER_COLUMNS[1:]])
    return (
        users.groupBy("user_id")
        .agg(F.max_by(row, order).alias("_u"), F.count(F.lit(1)).alias("versions"))
        .select("user_id", "_u.*", "versions")
    )


def order_message_dedup(orders: DataFrame) -> DataFrame:
    """One order per non-null id: its earliest message by (timestamp, partition, offset), plus copies."""
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS if c != "id"])
    return (
        orders.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(row, order).alias("_o"), F.count(F.lit(1)).alias("copies"))
        .select("id", "_o.*", "copies")
    )
