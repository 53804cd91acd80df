"""Replaying changes into table state.

Applying changes in order to a map from key to row leaves, for each key, the
outcome of the *last change that touched it*.  So the state is a grouped
``max_by`` over "touches": each change becomes one or two touches
``(key, order, store?, image)``; a key is present when its last touch stores.
That is a hash aggregate with partial aggregation: it does not depend on
input order or repeats, and a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefmt import parse_event_time
from tidepool.schemas import IMAGE_TIME_FORMAT, ORDER_COLUMNS, ORDER_IMAGE_SCHEMA, TEAM_COLUMNS, TEAM_IMAGE_SCHEMA
from tidepool.sources.changes import changelog_rows, table_events


# DuckDB statement of the current team table over ``db_changes``: the last
# touch of each key in (seq, half) order decides; ``{cut}`` limits the events
# by their first capture time.
_TEAM_STATE_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'team'
    ) WHERE rn = 1{cut}
),
touch AS (
    SELECT CAST("after"->>'team_id' AS BIGINT) AS k, seq * 2 + CASE WHEN op = 'u' THEN 1 ELSE 0 END AS ord,
           true AS store, "after" AS img
    FROM first WHERE op IN ('r', 'c', 'u') AND "after" IS NOT NULL
    UNION ALL
    SELECT CAST("before"->>'team_id' AS BIGINT), seq * 2, false, "before"
    FROM first WHERE op IN ('u', 'd') AND "before" IS NOT NULL
),
last AS (
    SELECT k, arg_max(store, ord) AS store, arg_max(img, ord) AS img FROM touch WHERE k IS NOT NULL GROUP BY k
)
SELECT k AS team_id, img->>'team_name' AS team_name,
       try_strptime(img->>'create_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS create_time,
       try_strptime(img->>'update_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS update_time
FROM last WHERE store
"""
CURRENT_TEAM_TABLE_SQL = _TEAM_STATE_SQL.format(cut="")

# DuckDB statement of the change audit: presence before a touch is the
# previous touch of the same key in (seq, half) order.
TEAM_CHANGE_AUDIT_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'team'
    ) WHERE rn = 1
),
touch AS (
    SELECT seq, op, CAST("after"->>'team_id' AS BIGINT) AS k, seq * 2 AS ord, true AS store, '+I' AS code
    FROM first WHERE op IN ('r', 'c')
    UNION ALL
    SELECT seq, op, CAST("before"->>'team_id' AS BIGINT), seq * 2, false, '-U' FROM first WHERE op = 'u'
    UNION ALL
    SELECT seq, op, CAST("after"->>'team_id' AS BIGINT), seq * 2 + 1, true, '+U' FROM first WHERE op = 'u'
    UNION ALL
    SELECT seq, op, CAST("before"->>'team_id' AS BIGINT), seq * 2, false, '-D' FROM first WHERE op = 'd'
),
seen AS (
    SELECT *, CASE WHEN k IS NULL THEN false
                   ELSE coalesce(lag(store) OVER (PARTITION BY k ORDER BY ord), false) END AS present
    FROM touch
)
SELECT seq, op, k AS team_id,
       CASE WHEN code = '+I' AND present THEN 'insert_present'
            WHEN code = '-U' AND NOT present THEN 'update_absent'
            WHEN code = '-D' AND NOT present THEN 'delete_absent' END AS problem
FROM seen
WHERE (code = '+I' AND present) OR (code = '-U' AND NOT present) OR (code = '-D' AND NOT present)
UNION ALL
SELECT seq, op, CAST("before"->>'team_id' AS BIGINT), 'key_changed'
FROM first
WHERE op = 'u' AND CAST("before"->>'team_id' AS BIGINT) <> CAST("after"->>'team_id' AS BIGINT)
"""

# DuckDB statement of the captured orders as a retract stream.
ORDER_RETRACT_STREAM_SQL = """
WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'orders'
    ) WHERE rn = 1
),
rows AS (
    SELECT seq, '+I' AS op, "after" AS img FROM ev WHERE op IN ('r', 'c')
    UNION ALL SELECT seq, '-U', "before" FROM ev WHERE op = 'u'
    UNION ALL SELECT seq, '+U', "after" FROM ev WHERE op = 'u'
    UNION ALL SELECT seq, '-D', "before" FROM ev WHERE op = 'd'
)
SELECT seq, op AS op_code, op IN ('+I', '+U') AS is_add,
       CAST(img->>'id' AS BIGINT) AS id, img->>'commodity_id' AS commodity_id,
       CAST(img->>'order_num' AS INTEGER) AS order_num, img->>'usercode' AS usercode, img->>'status' AS status,
       CAST(img->>'amount' AS DOUBLE) AS amount, img->>'phone_num' AS phone_num,
       try_strptime(img->>'create_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS create_time,
       img->>'addr' AS addr, img->>'order_flag' AS order_flag
FROM rows
"""
TEAM_TABLE_AS_OF_CUTOFF_SQL = _TEAM_STATE_SQL.format(cut=" AND captured_at <= TIMESTAMPTZ '2025-06-02 12:00:00+00'")


def touches(events: DataFrame, image_schema: str, key: str) -> DataFrame:
    """Touches of captured events: ``key, seq, sub, store, image``.

    ``r``/``c`` store the after image under its key; ``u`` removes the
    before image's key (sub 0), then stores the after image (sub 1); ``d``
    removes the before image's key.
    """
    rows = changelog_rows(events, image_schema)
    return rows.select(
        F.col(f"image.{key}").alias("_key"),
        "seq",
        "sub",
        F.col("op").isin("+I", "+U").alias("store"),
        "image",
        "op",
    )


def state_from_touches(t: DataFrame, order: Column) -> DataFrame:
    """Per key, the last touch by ``order``; keep keys whose last touch stores.

    A touch without a key (a missing image) cannot address a row and is ignored.
    """
    return (
        t.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max_by(F.struct("store", "image"), order).alias("_last"))
        .where(F.col("_last.store"))
        .select("_last.image.*")
    )


def _typed_team(df: DataFrame) -> DataFrame:
    return df.select(
        "team_id",
        "team_name",
        parse_event_time("create_time", IMAGE_TIME_FORMAT).alias("create_time"),
        parse_event_time("update_time", IMAGE_TIME_FORMAT).alias("update_time"),
    )


def cdc_current_state(changes: DataFrame, captured_until: str | None = None) -> DataFrame:
    """Current team table from captured changes (optionally as of a capture time).

    An event's capture time is its earliest delivery; with ``captured_until``
    only events captured at or before it are applied.
    """
    events = table_events(changes, "test", "team")
    if captured_until is not None:
        events = events.where(F.col("captured_at") <= F.to_timestamp(F.lit(captured_until)))
    t = touches(events, TEAM_IMAGE_SCHEMA, "team_id")
    return _typed_team(state_from_touches(t, F.struct("seq", "sub")))


def changelog_current_state(flat: DataFrame) -> DataFrame:
    """Current team table from changelog messages ordered by offset within a partition.

    ``-D`` removes the key, ``-U`` changes nothing, every other code (null
    included) stores the data image.  Times stay text.
    """
    t = flat.where(~F.coalesce(F.col("op") == F.lit("-U"), F.lit(False))).select(
        F.col("team_id").alias("_key"),
        F.struct("partition", "offset").alias("_order"),
        (~F.coalesce(F.col("op") == F.lit("-D"), F.lit(False))).alias("store"),
        F.struct(*[F.col(c) for c in TEAM_COLUMNS]).alias("image"),
    )
    return state_from_touches(t, F.col("_order"))


def history_current_state(history: DataFrame) -> DataFrame:
    """Current team table from labelled history rows (``op_code``, ``seq``, text times).

    Per team_id the last row by seq (``-U`` before ``+U``) decides: present
    when its code is ``+I`` or ``+U``.
    """
    sub = F.when(F.col("op_code") == F.lit("+U"), F.lit(1)).otherwise(F.lit(0))
    t = history.select(
        F.col("team_id").alias("_key"),
        F.struct(F.col("seq"), sub).alias("_order"),
        F.col("op_code").isin("+I", "+U").alias("store"),
        F.struct(*[F.col(c) for c in TEAM_COLUMNS]).alias("image"),
    )
    return _typed_team(state_from_touches(t, F.col("_order")))


def presence_before(t: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """Add ``_present``: whether the key held a row just before each touch.

    That is the ``store`` flag of the previous touch of the same key in
    (seq, sub) order.  A window over one key would put a hot key in a single
    task, so the order is split by seq into buckets of ``seq_bucket`` log
    positions: a ``lag`` inside (key, bucket), and for the first touch of a
    bucket the last flag of the key's previous bucket, found with a hash
    aggregate per (key, bucket) and a ``lag`` over that small table (one row
    per key and bucket).  A missing key is never present.
    """
    ordered = t.withColumn("_ord", F.col("seq") * 2 + F.col("sub")).withColumn(
        "_bucket", F.floor(F.col("seq") / F.lit(seq_bucket))
    )
    inside = Window.partitionBy("_key", "_bucket").orderBy("_ord")
    with_prev = ordered.withColumn("_prev_in", F.lag("store").over(inside))
    last = ordered.groupBy("_key", "_bucket").agg(F.max_by("store", "_ord").alias("_last"))
    across = Window.partitionBy("_key").orderBy("_bucket")
    seeds = last.select("_key", "_bucket", F.lag("_last").over(across).alias("_prev_bucket"))
    joined = with_prev.join(seeds, ["_key", "_bucket"], "left")
    present = F.when(F.col("_key").isNull(), F.lit(False)).otherwise(
        F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"), F.lit(False))
    )
    return joined.withColumn("_present", present).drop("_ord", "_bucket", "_prev_in", "_prev_bucket")


def changelog_audit(changes: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """Team changes that do not fit the table state at their position.

    Problems: ``insert_present`` (r/c of a present key), ``update_absent`` (u
    of an absent before key), ``delete_absent`` (d of an absent key) and
    ``key_changed`` (u whose before and after keys are both known and
    differ).  A missing key is never present.  Presence before a touch is
    whether the previous touch of the same key stored (``presence_before``);
    the state still changes as usual.
    """
    events = table_events(changes, "test", "team")
    carry = [F.col("op").alias("event_op"), F.from_json("after", TEAM_IMAGE_SCHEMA)["team_id"].alias("after_key")]
    rows = changelog_rows(events, TEAM_IMAGE_SCHEMA, carry).select(
        F.col("image.team_id").alias("_key"), "seq", "sub", F.col("op").isin("+I", "+U").alias("store"), "op", "event_op", "after_key"
    )
    prev = presence_before(rows, seq_bucket)
    misfit = (
        F.when((F.col("op") == "+I") & F.col("_present"), F.lit("insert_present"))
        .when((F.col("op") == "-U") & ~F.col("_present"), F.lit("update_absent"))
        .when((F.col("op") == "-D") & ~F.col("_present"), F.lit("delete_absent"))
    )
    changed = F.when((F.col("op") == "-U") & (F.col("_key") != F.col("after_key")), F.lit("key_changed"))
    problems = F.explode(F.array_compact(F.array(misfit, changed)))
    return prev.select("seq", F.col("event_op").alias("op"), F.col("_key").alias("team_id"), problems.alias("problem"))


def order_changelog(changes: DataFrame) -> DataFrame:
    """Captured orders as typed changelog rows: seq, op_code, is_add, sub and the ten fields."""
    rows = changelog_rows(table_events(changes, "test", "orders"), ORDER_IMAGE_SCHEMA)
    return rows.select(
        "seq",
        F.col("op").alias("op_code"),
        F.col("op").isin("+I", "+U").alias("is_add"),
        "sub",
        *[
            parse_event_time(F.col(f"image.{c}"), IMAGE_TIME_FORMAT).alias(c) if c == "create_time" else F.col(f"image.{c}")
            for c in ORDER_COLUMNS
        ],
    )


def orders_current_state(changes: DataFrame) -> DataFrame:
    """Current captured orders table (typed), one row per id left after replay."""
    t = touches(table_events(changes, "test", "orders"), ORDER_IMAGE_SCHEMA, "id")
    state = state_from_touches(t, F.struct("seq", "sub"))
    return state.select(
        *[parse_event_time(F.col(c), IMAGE_TIME_FORMAT).alias(c) if c == "create_time" else F.col(c) for c in ORDER_COLUMNS]
    )


def order_status_transitions(changes: DataFrame) -> DataFrame:
    """Status changes of captured orders: one row per (from_status, to_status).

    Every de-duplicated ``u`` event of the orders table with both images is a
    transition from the before image's status to the after image's (an
    unchanged status included; null is a value).  ``transitions`` counts
    events and ``orders`` distinct order ids.  A hash aggregate with partial
    aggregation; the distinct count is planned as a second aggregate.
    """
    events = table_events(changes, "test", "orders").where(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull()
    )
    before = F.from_json("before", ORDER_IMAGE_SCHEMA)
    after = F.from_json("after", ORDER_IMAGE_SCHEMA)
    return (
        events.select(
            before["status"].alias("from_status"), after["status"].alias("to_status"), after["id"].alias("id")
        )
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("orders"))
    )
