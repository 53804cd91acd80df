"""Row versions with validity ranges, and joins to the version that was valid at a time.

The version valid at some point is the last one before it, so both need a row's
neighbour within its key.  Ordering a whole key in one task would let a hot key
hold it up.  A key's rows are therefore ordered within ranges, and a small table
with one row per key and range carries the neighbour over from range to range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefmt import parse_event_time
from tidepool.schemas import IMAGE_TIME_FORMAT, ORDER_IMAGE_SCHEMA, TEAM_IMAGE_SCHEMA
from tidepool.sources.changes import changelog_rows, table_events

# DuckDB statement of the team versions: a version ends at the next touch of its key in (seq, half) order.
TEAM_VERSIONS_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY seq ORDER BY captured_at, op NULLS FIRST, "before" NULLS FIRST, "after" NULLS FIRST
        ) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'team'
    ) WHERE rn = 1
),
touch AS (
    SELECT CAST("after"->>'team_id' AS BIGINT) AS k, seq, captured_at, seq * 2 + CASE WHEN op = 'u' THEN 1 ELSE 0 END AS ord,
           true AS store, "after" AS img
    FROM first WHERE op IN ('r', 'c', 'u') AND "after" IS NOT NULL
    UNION ALL
    SELECT CAST("before"->>'team_id' AS BIGINT), seq, captured_at, seq * 2, false, "before"
    FROM first WHERE op IN ('u', 'd') AND "before" IS NOT NULL
),
ended AS (
    SELECT *, lead(seq) OVER (PARTITION BY k ORDER BY ord) AS to_seq, lead(captured_at) OVER (PARTITION BY k ORDER BY ord) AS valid_to
    FROM touch WHERE k IS NOT NULL
)
SELECT k AS team_id, img->>'team_name' AS team_name,
       try_strptime(img->>'create_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS create_time,
       try_strptime(img->>'update_time', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS update_time,
       seq AS from_seq, to_seq, captured_at AS valid_from, valid_to, to_seq IS NULL AS is_current
FROM ended WHERE store
"""

# DuckDB statement of the stays: statuses and removals of each order in log order, without those that change nothing.
STATUS_DURATIONS_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY seq ORDER BY captured_at, op NULLS FIRST, "before" NULLS FIRST, "after" NULLS FIRST
        ) AS rn
        FROM db_changes WHERE source_db = 'test' AND source_table = 'orders'
    ) WHERE rn = 1
),
mark AS (
    SELECT CAST("before"->>'id' AS BIGINT) AS id, seq * 2 AS ord, captured_at, op, NULL AS status FROM first
    WHERE op = 'd' OR op = 'u' AND CAST("after"->>'id' AS BIGINT) IS DISTINCT FROM CAST("before"->>'id' AS BIGINT)
    UNION ALL
    SELECT CAST("after"->>'id' AS BIGINT), seq * 2 + 1, captured_at, op, "after"->>'status' FROM first
    WHERE op IN ('r', 'c', 'u') AND "after"->>'status' IS NOT NULL
),
step AS (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY ord) AS previous FROM mark WHERE id IS NOT NULL
),
stay AS (
    SELECT *, lead(captured_at) OVER (PARTITION BY id ORDER BY ord) AS ended
    FROM step WHERE status IS DISTINCT FROM previous
),
timed AS (
    SELECT *, CASE WHEN op <> 'r' THEN (epoch_us(ended) - epoch_us(captured_at)) / 1e6 END AS seconds FROM stay WHERE status IS NOT NULL
)
SELECT strftime(captured_at, '%Y-%m-%d') AS day, status, COUNT(*)::BIGINT AS stays, (COUNT(*) - COUNT(ended))::BIGINT AS open_stays,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM timed GROUP BY ALL
"""


def with_next(rows: DataFrame, key: str, order: str, bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the next row of the same ``key`` by ``order`` (null for the last).

    ``bucket`` must not fall as ``order`` rises.  Rows are ordered within a key's
    buckets, and a bucket's last row gets the first value of the key's next one.
    """
    placed = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    inside = placed.withColumn("_inside", F.lead("_value").over(Window.partitionBy(key, "_bucket").orderBy(order)))
    firsts = placed.groupBy(key, "_bucket").agg(F.min_by("_value", order).alias("_first"))
    later = firsts.select(key, "_bucket", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_later"))
    return inside.join(later, [key, "_bucket"]).withColumn(name, F.coalesce("_inside", "_later")).drop("_bucket", "_value", "_inside", "_later")


def team_versions(changes: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """Every row that the captured team table ever held, with the range in which it was valid.

    Each stored image is a version.  It ends at the next event that removes its
    ``team_id`` or stores another image under it; an update ends one version and
    starts another at the same ``seq``.  The versions with
    ``from_seq <= S and (to_seq is null or to_seq > S)`` are the table after
    event S.  An image that is missing or lacks its ``team_id`` is skipped.
    """
    events = table_events(changes, "test", "team")
    rows = changelog_rows(events, TEAM_IMAGE_SCHEMA)
    touches = rows.select(
        F.col("image.team_id").alias("team_id"),
        "image",
        "seq",
        "captured_at",
        (F.col("seq") * 2 + F.col("sub")).alias("_at"),
        F.col("op").isin("+I", "+U").alias("_stores"),
    ).where(F.col("team_id").isNotNull())
    ended = with_next(touches, "team_id", "_at", F.floor(F.col("seq") / seq_bucket), F.struct("seq", "captured_at"), "_end")
    return ended.where("_stores").select(
        "team_id",
        "image.team_name",
        parse_event_time("image.create_time", IMAGE_TIME_FORMAT).alias("create_time"),
        parse_event_time("image.update_time", IMAGE_TIME_FORMAT).alias("update_time"),
        F.col("seq").alias("from_seq"),
        F.col("_end.seq").alias("to_seq"),
        F.col("captured_at").alias("valid_from"),
        F.col("_end.captured_at").alias("valid_to"),
        F.col("_end").isNull().alias("is_current"),
    )


def order_status_durations(changes: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """How long captured orders stay in each status, per day on which the stay began.

    A stay begins when an order gets a status that it didn't have just before,
    and ends with its next status or its removal; an image without a status
    changes none.  Stays that the snapshot found (``r``) have no known start and
    are left out of ``median_seconds`` and ``p95_seconds``.
    """
    events = table_events(changes, "test", "orders")
    carry = [F.col("op").alias("event"), F.from_json("after", ORDER_IMAGE_SCHEMA)["id"].alias("after_id")]
    rows = changelog_rows(events, ORDER_IMAGE_SCHEMA, carry)
    removes = (F.col("op") == "-D") | (F.col("op") == "-U") & ~F.col("after_id").eqNullSafe(F.col("image.id"))
    gives = F.col("op").isin("+I", "+U") & F.col("image.status").isNotNull()
    marks = rows.where((removes | gives) & F.col("image.id").isNotNull()).select(
        F.col("image.id").alias("id"), "seq", (F.col("seq") * 2 + F.col("sub")).alias("_at"), "captured_at", "event",
        F.when(gives, F.col("image.status")).alias("status"),
    )
    bucket = F.floor(F.col("seq") / seq_bucket)
    # The row before is the next one in the opposite order.
    steps = with_next(marks.withColumn("_back", -F.col("_at")), "id", "_back", -bucket, F.struct("status"), "_previous")
    steps = steps.where(~F.col("status").eqNullSafe(F.col("_previous.status")))
    stays = with_next(steps, "id", "_at", bucket, F.struct("captured_at"), "_end").where(F.col("status").isNotNull())
    seconds = (F.unix_micros("_end.captured_at") - F.unix_micros("captured_at")) / 1e6
    timed = stays.select(F.date_format("captured_at", "yyyy-MM-dd").alias("day"), "status", "_end", F.when(F.col("event") != "r", seconds).alias("_seconds"))
    return timed.groupBy("day", "status").agg(
        F.count("*").alias("stays"),
        F.count_if(F.col("_end").isNull()).alias("open_stays"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _seconds)").alias("median_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _seconds)").alias("p95_seconds"),
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    columns: Sequence[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``version``, a struct of ``columns``: the last version of the fact's ``key`` that starts at or before its ``time``.

    ``versions`` has the same ``key`` and ``time`` columns and at most one row for
    each pair of them.  Facts without a key, a time or an earlier version keep a
    null.  Facts and versions of a key meet within ranges of ``bucket_seconds``.
    """
    kind = facts.select(F.struct("*").alias("f")).schema["f"].dataType.simpleString()
    version = F.struct(*columns)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    mixed = (
        facts.where(usable)
        .select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_fact"), F.lit(None).cast(_kind(versions, version)).alias("_version"))
        .unionByName(versions.where(usable).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).cast(kind).alias("_fact"), version.alias("_version")))
        .withColumn("_bucket", F.floor(F.unix_seconds("_time") / bucket_seconds))
    )
    # A version that starts exactly at a fact's time comes before it.
    within = Window.partitionBy("_key", "_bucket").orderBy("_time", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = mixed.withColumn("_seen", F.last("_version", ignorenulls=True).over(within))
    lasts = mixed.groupBy("_key", "_bucket").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_time"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lasts.select("_key", "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    joined = seen.where(F.col("_fact").isNotNull()).join(earlier, ["_key", "_bucket"]).select("_fact.*", F.coalesce("_seen", "_earlier").alias("version"))
    return joined.unionByName(facts.where(~usable).withColumn("version", F.lit(None).cast(_kind(versions, version))))


def _kind(rows: DataFrame, column: Column) -> str:
    return rows.select(column.alias("c")).schema["c"].dataType.simpleString()
