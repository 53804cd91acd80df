"""Joining orders to the user and commodity dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import ORDER_COLUMNS
from tidepool.sources.orders import QUOTED_ORDERS_SQL, TYPED_CSV_ORDERS_SQL

# DuckDB statements of the wide order and its unmatched report: CSV orders
# with exactly ten fields kept as text, the newest user row, the commodity.
_TEXT_ORDERS = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM order_messages
    WHERE topic = 'order_csv' AND value IS NOT NULL
),
raw AS (
    SELECT "partition", "offset", regexp_extract_all(v || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS r FROM m
),
o AS (
    SELECT "partition", "offset",
           list_transform(r, lambda x: nullif(
               CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f
    FROM raw WHERE len(r) = 10
),
u AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY updated_at DESC, user_name DESC NULLS LAST, phone DESC NULLS LAST,
                     email DESC NULLS LAST, grade DESC NULLS LAST
        ) AS rn FROM users
    ) WHERE rn = 1
)
"""
WIDE_ORDERS_SQL = _TEXT_ORDERS + """
SELECT o."partition", o."offset", f[1] AS id, f[2] AS commodity_id, f[3] AS order_num, f[4] AS usercode,
       f[5] AS status, f[6] AS amount, f[7] AS phone_num, f[8] AS create_time, f[9] AS addr, f[10] AS order_flag,
       u.user_name, u.user_id, u.phone, u.email, u.grade,
       c.commodity_name, c.commodity_colour, c.commodity_no, c.description
FROM o LEFT JOIN u ON u.user_id = o.f[4] LEFT JOIN commodities c ON c.commodity_id = o.f[2]
"""
UNMATCHED_WIDE_ORDERS_SQL = _TEXT_ORDERS + """
SELECT "partition", "offset", f[4] AS usercode, f[2] AS commodity_id,
       f[4] IS NULL OR f[4] NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS user_missing,
       f[2] IS NULL OR f[2] NOT IN (SELECT commodity_id FROM commodities WHERE commodity_id IS NOT NULL) AS commodity_missing
FROM o
WHERE f[4] IS NULL OR f[4] NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
   OR f[2] IS NULL OR f[2] NOT IN (SELECT commodity_id FROM commodities WHERE commodity_id IS NOT NULL)
"""

# DuckDB statement of the as-of join of CSV orders to the contact data in quoted orders.
ORDER_USERS_AS_OF_SQL = f"""
WITH q AS ({QUOTED_ORDERS_SQL}),
v AS (
    SELECT q.usercode AS u, q.create_time AS since, arg_max({{'p': q.phone_num, 'a': q.addr}}, (o."timestamp", o."partition", o."offset")) AS d
    FROM q JOIN order_messages o ON o.topic = 'order_quoted' AND o."partition" = q."partition" AND o."offset" = q."offset"
    WHERE q.usercode IS NOT NULL AND q.create_time IS NOT NULL GROUP BY ALL
),
c AS ({TYPED_CSV_ORDERS_SQL})
SELECT c.*, v.d.p AS user_phone, v.d.a AS user_addr, v.since AS user_since
FROM c ASOF LEFT JOIN v ON c.usercode = v.u AND c.create_time >= v.since
"""

# Rows up to which a dimension is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000

USER_FIELDS = ["user_name", "user_id", "phone", "email", "grade"]
COMMODITY_FIELDS = ["commodity_name", "commodity_colour", "commodity_no", "description"]


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking its row count.

    Above the bound the plain DataFrame is returned and the planner picks a
    shuffle join (adaptive execution may still broadcast it from runtime
    sizes).  The check is one count of a dimension, not of the fact table.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def latest_users_for_join(users: DataFrame) -> DataFrame:
    """Per user_id the row with the greatest updated_at (ties: greatest user_name, then phone, email, grade)."""
    order = F.struct(
        "updated_at",
        *[x for c in ("user_name", "phone", "email", "grade") for x in (F.col(c).isNotNull(), F.col(c))],
    )
    row = F.struct(*[F.col(c) for c in ["user_name", "phone", "email", "grade"]])
    return users.groupBy("user_id").agg(F.max_by(row, order).alias("_u")).select("user_id", "_u.*")


def user_versions(orders: DataFrame) -> DataFrame:
    """Contact data of users as their own orders state them: ``usercode``, ``create_time``, ``user_phone``, ``user_addr``, ``user_since``.

    Of a user's orders with one ``create_time`` the last to arrive counts.
    """
    row = F.struct(F.col("phone_num").alias("user_phone"), F.col("addr").alias("user_addr"), F.col("create_time").alias("user_since"))
    newest = F.max_by(row, F.struct("timestamp", "partition", "offset")).alias("_v")
    return orders.groupBy("usercode", "create_time").agg(newest).select("usercode", "create_time", "_v.*")


def order_wide(orders: DataFrame, users: DataFrame, commodities: DataFrame) -> DataFrame:
    """The 19-field wide order: order fields, newest user row and commodity row (left joins).

    Keys match as exact text; a null key never matches.  The hot user (a tenth
    of all orders) is harmless when the user side is broadcast; above the
    bound, adaptive skew-join splitting handles it.
    """
    u = broadcast_if_small(latest_users_for_join(users)).select(
        F.col("user_id").alias("_uid"), *[F.col(c) for c in USER_FIELDS]
    )
    c = broadcast_if_small(commodities).select(
        F.col("commodity_id").alias("_cid"), *[F.col(x) for x in COMMODITY_FIELDS]
    )
    joined = orders.join(u, orders["usercode"] == u["_uid"], "left").join(
        c, orders["commodity_id"] == c["_cid"], "left"
    )
    return joined.select(
        "partition", "offset", *ORDER_COLUMNS, *USER_FIELDS, *COMMODITY_FIELDS
    )


def wide_order_unmatched(orders: DataFrame, users: DataFrame, commodities: DataFrame) -> DataFrame:
    """Orders whose user or commodity has no dimension row, with a flag per side."""
    uid = broadcast_if_small(users.select(F.col("user_id").alias("_uid")).distinct()).withColumn("_u", F.lit(True))
    cid = broadcast_if_small(commodities.select(F.col("commodity_id").alias("_cid")).distinct()).withColumn(
        "_c", F.lit(True)
    )
    joined = orders.join(uid, orders["usercode"] == uid["_uid"], "left").join(
        cid, orders["commodity_id"] == cid["_cid"], "left"
    )
    return joined.select(
        "partition",
        "offset",
        "usercode",
        "commodity_id",
        F.col("_u").isNull().alias("user_missing"),
        F.col("_c").isNull().alias("commodity_missing"),
    ).where(F.col("user_missing") | F.col("commodity_missing"))
