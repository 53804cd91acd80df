"""Decoding order messages: CSV, fully quoted and JSON topics.

Each decoder returns one row per message with the position columns
(``topic, partition, offset, timestamp``), the raw ``value`` text, the typed
order fields and ``reject``: null for a valid message, otherwise a short
reason.  ``split_rejects`` turns that into the valid table and a quarantine
side output; ``on_error="fail"`` raises on the first reject instead.

Everything is built-in column expressions (``from_csv``, ``from_json``,
``split``, ``try_cast``), so decoding stays inside whole-stage code
generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.jsontext import STRICT_JSON, is_one_object
from tidepool.functions.timefmt import parse_event_time
from tidepool.schemas import ORDER_COLUMNS, ORDER_FIELDS

POSITION = ["topic", "partition", "offset", "timestamp"]

# DuckDB statements of the JSON-order decoding over ``order_messages``: a
# valid message is one JSON object whose id is absent, null or a 64-bit
# integer and whose create_time is absent, null or a parsable time.
_JSON_MESSAGES = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM order_messages
    WHERE topic = 'order_json' AND value IS NOT NULL
),
j AS (
    SELECT "partition", "offset", v FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
t AS (
    SELECT "partition", "offset", json_type(v, '$.id') AS id_type, v->>'id' AS id_text, v->>'order_flag' AS order_flag,
           v->>'create_time' AS ct,
           coalesce(try_strptime(v->>'create_time', '%Y-%m-%d %H:%M:%S.%f'),
                    try_strptime(v->>'create_time', '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ AS create_time
    FROM j
)
"""
JSON_ORDERS_SQL = _JSON_MESSAGES + """
SELECT "partition", "offset", TRY_CAST(id_text AS BIGINT) AS id, order_flag, create_time FROM t
WHERE (id_type IS NULL OR id_type = 'NULL'
       OR (id_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL))
  AND (ct IS NULL OR create_time IS NOT NULL)
"""
JSON_ORDERS_PER_CHANNEL_SQL = """
SELECT order_flag, COUNT(*)::BIGINT AS orders FROM (""" + JSON_ORDERS_SQL + """) GROUP BY order_flag
"""
JSON_ORDER_IDS_SQL = _JSON_MESSAGES + """
SELECT DISTINCT TRY_CAST(id_text AS BIGINT) AS id FROM t
WHERE id_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
"""

# DuckDB statement of the CSV-order decoding over ``order_messages``: fields
# are cut by a regular expression (a quoted field may hold commas and doubled
# quotes), unquoted, and empty fields become null.
CSV_ORDERS_SQL = """
WITH m AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM order_messages
    WHERE topic = 'order_csv' AND value IS NOT NULL
),
raw AS (
    SELECT "partition", "offset", "timestamp",
           regexp_extract_all(v || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS r
    FROM m
),
f AS (
    SELECT "partition", "offset", "timestamp", len(r) AS n,
           list_transform(r, lambda x: nullif(
               CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f
    FROM raw
),
t AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[3] AS INTEGER) AS order_num,
           TRY_CAST(f[6] AS DOUBLE) AS amount,
           coalesce(try_strptime(f[8], '%Y-%m-%d %H:%M:%S.%f'), try_strptime(f[8], '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ AS create_time
    FROM f
)
SELECT "partition", "offset", "timestamp", id, f[2] AS commodity_id, order_num, f[4] AS usercode, f[5] AS status,
       amount, f[7] AS phone_num, create_time, f[9] AS addr, f[10] AS order_flag
FROM t
WHERE n = 10 AND (f[1] IS NULL OR id IS NOT NULL) AND (f[3] IS NULL OR order_num IS NOT NULL)
  AND (f[6] IS NULL OR amount IS NOT NULL) AND (f[8] IS NULL OR create_time IS NOT NULL)
"""
CSV_ORDERS_SUBQUERY = "(" + CSV_ORDERS_SQL + ")"
TYPED_CSV_ORDERS_SQL = f"""
SELECT "partition", "offset", id, commodity_id, order_num, usercode, status, amount, phone_num, create_time, addr, order_flag
FROM {CSV_ORDERS_SUBQUERY}
"""
CHANNEL_TOTALS_SQL = f"""
SELECT order_flag, COUNT(*)::BIGINT AS orders, SUM(order_num)::BIGINT AS quantity, SUM(amount) AS amount
FROM {CSV_ORDERS_SUBQUERY} GROUP BY order_flag
"""
HOURLY_ORDER_TOTALS_SQL = f"""
SELECT date_trunc('hour', create_time) AS window_start, COUNT(*)::BIGINT AS orders, SUM(order_num)::BIGINT AS quantity,
       SUM(amount) AS amount, COUNT(DISTINCT status)::BIGINT AS statuses, COUNT(DISTINCT usercode)::BIGINT AS users
FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL GROUP BY 1
"""
FIRST_MESSAGE_PER_ORDER_SQL = f"""
SELECT id, commodity_id, order_num, usercode, status, amount, phone_num, create_time, addr, order_flag, copies
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY id)::BIGINT AS copies,
           row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
    FROM {CSV_ORDERS_SUBQUERY} WHERE id IS NOT NULL
) WHERE rn = 1
"""
CHANNEL_RETRACT_VIEW_SQL = f"""
SELECT "partition", "offset", usercode, order_flag, true AS is_add FROM {CSV_ORDERS_SUBQUERY}
"""
ARRIVAL_LAG_PER_MINUTE_SQL = f"""
SELECT strftime(create_time, '%Y-%m-%d') AS dt, strftime(create_time, '%H') AS h, strftime(create_time, '%M') AS m,
       COUNT(*)::BIGINT AS "rows", MAX((epoch_us("timestamp") - epoch_us(create_time)) / 1e6) AS max_lag_seconds,
       COUNT(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(create_time)) / 1e6 > 60)::BIGINT AS late_rows
FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL GROUP BY ALL
"""
MINUTE_PARTITION_STARTS_SQL = f"""
SELECT DISTINCT strftime(create_time, '%Y-%m-%d') AS dt, strftime(create_time, '%H') AS h,
       strftime(create_time, '%M') AS m, date_trunc('minute', create_time) AS partition_start
FROM {CSV_ORDERS_SUBQUERY} WHERE create_time IS NOT NULL
"""

# DuckDB statement of the quoted-order decoding over ``order_messages``.
QUOTED_ORDERS_SQL = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM order_messages
    WHERE topic = 'order_quoted' AND value IS NOT NULL
),
p AS (SELECT "partition", "offset", string_split(v[2:length(v) - 1], '","') AS f FROM m),
t AS (
    SELECT "partition", "offset", len(f) AS n, f,
           TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[3] AS INTEGER) AS order_num, TRY_CAST(f[6] AS DOUBLE) AS amount,
           coalesce(try_strptime(f[8], '%Y-%m-%d %H:%M:%S.%f'), try_strptime(f[8], '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ AS create_time
    FROM p
)
SELECT "partition", "offset", id, f[2] AS commodity_id, order_num, f[4] AS usercode, f[5] AS status, amount,
       f[7] AS phone_num, create_time, f[9] AS addr, f[10] AS order_flag
FROM t
WHERE n = 10 AND id IS NOT NULL AND order_num IS NOT NULL AND amount IS NOT NULL AND create_time IS NOT NULL
"""

# A double-quoted CSV field: quotes around, doubled quotes inside.  The
# possessive quantifiers keep Java's regex engine from recursing per
# character on very long fields.
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'

_CSV_STRINGS = ", ".join(f"{name} string" for name in ORDER_COLUMNS)


# Casting to double also takes forms such as 12d, 0x1p3 and Infinity, which aren't decimal numbers.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _parsed(text: Column, kind: str) -> Column:
    """A number or time field from its text; null when the text is none."""
    if kind == "timestamp":
        return parse_event_time(text)
    if kind == "double":
        return F.when(text.rlike(_DECIMAL), text.try_cast(kind))
    return text.try_cast(kind)


def _typed(fields: dict[str, Column]) -> list[Column]:
    """Typed order columns from text columns (unparsable numbers become null)."""
    out = []
    for name, kind in ORDER_FIELDS:
        c = fields[name]
        out.append((c if kind == "string" else _parsed(c, kind)).alias(name))
    return out


def _numeric_reject(fields: dict[str, Column], empty_is_null: bool) -> Column:
    """Reason for the first order number or time that is present but does not parse."""
    reason = F.lit(None).cast("string")
    for name, kind in reversed(ORDER_FIELDS):
        if kind == "string":
            continue
        raw = fields[name]
        parsed = _parsed(raw, kind)
        present = raw.isNotNull() if empty_is_null else F.lit(True)
        reason = F.when(present & parsed.isNull(), F.lit(f"bad {name}")).otherwise(reason)
    return reason


def decode_once(decoded: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Fix the decoded columns so that later filters read them instead of re-parsing.

    Catalyst pushes a filter below the projection that computes its columns
    and substitutes their expressions, so a ``reject`` filter would run the
    parser again for every field it checks.  Passing the decoded columns
    through a one-element ``inline`` stops that push-down: the message is
    parsed once and the filter reads the result.  ``carry`` columns (such as
    positions and the raw text) pass beside the generator, so the optimizer
    can still drop them when nothing downstream reads them.
    """
    carry = [c for c in (carry or []) if c in decoded.columns]
    derived = [c for c in decoded.columns if c not in carry]
    out = decoded.select(*carry, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))
    return out.select(*decoded.columns)


def csv_field_count(text: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED_FIELD, ""), ",", -1))


def decode_csv_orders(frames: DataFrame, topic: str = "order_csv") -> DataFrame:
    """Typed orders from a headerless CSV topic.

    A field may be wrapped in double quotes to hold commas, with ``""`` for a
    quote inside.  Exactly ten fields; empty fields are null; text is kept as
    sent.  id, order_num, amount and create_time must parse when present.
    """
    msgs = frames.where(F.col("topic") == F.lit(topic)).select(
        *POSITION, F.col("value").cast("string").alias("value")
    )
    fields, reject = _csv_parts(F.col("value"))
    return decode_once(msgs.select(*POSITION, "value", *_typed(fields), reject.alias("reject")), [*POSITION, "value"])


def _csv_parts(text: Column) -> tuple[dict[str, Column], Column]:
    """Text fields and reject reason of a CSV order line."""
    parsed = F.from_csv(text, _CSV_STRINGS, {"escape": '"', "mode": "PERMISSIVE"})
    fields = {name: parsed[name] for name in ORDER_COLUMNS}
    reject = (
        F.when(text.isNull(), F.lit("null value"))
        .when(csv_field_count(text) != 10, F.lit("field count"))
        .otherwise(_numeric_reject(fields, empty_is_null=True))
    )
    return fields, reject


def decode_csv_text_orders(frames: DataFrame, topic: str = "order_csv") -> DataFrame:
    """CSV orders with exactly ten fields, every field kept as text (no number parsing)."""
    msgs = frames.where(F.col("topic") == F.lit(topic)).select(
        *POSITION, F.col("value").cast("string").alias("value")
    )
    parsed = F.from_csv(F.col("value"), _CSV_STRINGS, {"escape": '"', "mode": "PERMISSIVE"})
    return msgs.where(F.col("value").isNotNull() & (csv_field_count(F.col("value")) == 10)).select(
        *POSITION, *[parsed[name].alias(name) for name in ORDER_COLUMNS]
    )


def decode_quoted_orders(frames: DataFrame, topic: str = "order_quoted") -> DataFrame:
    """Typed orders from fully quoted lines, split as the source writes them.

    The first and last character are dropped and the rest split on the three
    characters ``","``.  Text parts are kept as they are: an empty part stays
    an empty string and inner quotes are not unescaped.  id, order_num,
    amount and create_time must all parse.
    """
    msgs = frames.where(F.col("topic") == F.lit(topic)).select(
        *POSITION, F.col("value").cast("string").alias("value")
    )
    fields, reject = _quoted_parts(F.col("value"))
    return decode_once(msgs.select(*POSITION, "value", *_typed(fields), reject.alias("reject")), [*POSITION, "value"])


def _quoted_parts(text: Column) -> tuple[dict[str, Column], Column]:
    """Text parts and reject reason of a fully quoted order line."""
    inner = F.substring(text, F.lit(2), F.char_length(text) - F.lit(2))
    parts = F.split(inner, '","', -1)
    fields = {name: F.get(parts, i) for i, name in enumerate(ORDER_COLUMNS)}
    reject = (
        F.when(text.isNull(), F.lit("null value"))
        .when(F.size(parts) != 10, F.lit("field count"))
        .otherwise(_numeric_reject(fields, empty_is_null=False))
    )
    return fields, reject


JSON_ORDER_SCHEMA = "id bigint, order_flag string, create_time string"


def decode_json_orders(
    frames: DataFrame, topic: str = "order_json", schema: str = JSON_ORDER_SCHEMA
) -> DataFrame:
    """Orders from a JSON topic, keeping only the declared fields.

    Undeclared fields are ignored; a missing or JSON-null field is null.
    Rejects: a null value, text that is not one JSON object, a declared field
    of the wrong JSON type (such as a non-integer id), or a create_time that
    is present but does not parse.  ``create_time`` is read as text and parsed
    with the event-time format.
    """
    msgs = frames.where(F.col("topic") == F.lit(topic)).select(
        *POSITION, F.col("value").cast("string").alias("value")
    )
    out, reject = _json_parts(F.col("value"), schema)
    return decode_once(msgs.select(*POSITION, "value", *out, reject.alias("reject")), [*POSITION, "value"])


def _json_parts(text: Column, schema: str = JSON_ORDER_SCHEMA) -> tuple[list[Column], Column]:
    """Declared columns and reject reason of a JSON order message."""
    parsed = F.from_json(
        text,
        schema + ", _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"} | STRICT_JSON,
    )
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    out = [
        (parse_event_time(parsed[name]) if name == "create_time" else parsed[name]).alias(name) for name in names
    ]
    time_bad = (
        parsed["create_time"].isNotNull() & parse_event_time(parsed["create_time"]).isNull()
        if "create_time" in names
        else F.lit(False)
    )
    reject = (
        F.when(text.isNull(), F.lit("null value"))
        .when(parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_one_object(text), F.lit("malformed json"))
        .when(time_bad, F.lit("bad create_time"))
    )
    return out, reject


ORDER_TOPICS = ["order_csv", "order_quoted", "order_json"]
_JSON_ORDER = ", ".join(f"{name} {'string' if kind == 'timestamp' else kind}" for name, kind in ORDER_FIELDS)


def decode_all_orders(frames: DataFrame) -> DataFrame:
    """Orders of all three topics in one form, each message read by its topic's rules.

    Empty text becomes null everywhere.  JSON numbers must be numbers, and its
    other fields are text.  An order without ``id`` or ``create_time`` is a reject.
    """
    msgs = frames.where(F.col("topic").isin(ORDER_TOPICS)).select(*POSITION, F.col("value").cast("string").alias("value"))
    text = F.col("value")
    forms = {"order_csv": _csv_parts(text), "order_quoted": _quoted_parts(text)}
    made, json_reject = _json_parts(text, _JSON_ORDER)
    order, reject = F.struct(*made), json_reject
    for topic, (fields, bad) in forms.items():
        order = F.when(F.col("topic") == topic, F.struct(*_typed(fields))).otherwise(order)
        reject = F.when(F.col("topic") == topic, bad).otherwise(reject)
    # Fixed before the checks below read it, so that each message is parsed once.
    rows = decode_once(msgs.select(*POSITION, "value", order.alias("_order"), reject.alias("reject")), [*POSITION, "value"])
    columns = [F.nullif(f"_order.{name}", F.lit("")).alias(name) if kind == "string" else F.col(f"_order.{name}") for name, kind in ORDER_FIELDS]
    missing = F.when(F.col("id").isNull(), F.lit("null id")).when(F.col("create_time").isNull(), F.lit("null create_time"))
    return rows.select(*POSITION, "value", *columns, "reject").withColumn("reject", F.coalesce("reject", missing))


def first_messages(valid: DataFrame) -> DataFrame:
    """One row per order id: its earliest message over all topics (by timestamp, topic, partition, offset) and ``copies``."""
    row = F.struct(*[name for name in ORDER_COLUMNS if name != "id"], "topic")
    first = F.min_by(row, F.struct("timestamp", "topic", "partition", "offset")).alias("_o")
    return valid.groupBy("id").agg(first, F.count("*").alias("copies")).select("id", "_o.*", "copies")


def split_rejects(decoded: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into (valid rows, rejects).

    ``quarantine`` returns the rejects as a side output holding their
    position, raw text and reason.  ``fail`` raises on the first reject and
    returns no rows; it runs one pushed-down existence check before the job.
    """
    valid = decoded.where(F.col("reject").isNull()).drop("reject")
    rejects = decoded.where(F.col("reject").isNotNull()).select(*POSITION, "value", "reject")
    if on_error == "fail":
        if decoded.isStreaming:
            raise ValueError("fail mode needs a bounded input; use quarantine on streams")
        first = rejects.select("topic", "partition", "offset", "reject").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"reject at {r.topic}/{r.partition}/{r.offset}: {r.reject}")
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error mode {on_error!r}")
    return valid, rejects


def csv_orders(frames: DataFrame, topic: str = "order_csv", on_error: str = "quarantine") -> DataFrame:
    """Valid typed CSV orders with their position (``topic_csv_ingest``)."""
    return split_rejects(decode_csv_orders(frames, topic), on_error)[0]


def ingest_rejects(frames: DataFrame) -> DataFrame:
    """Every order message the CSV, quoted or JSON decoder rejects, with position and text.

    One scan of the frames: the reject rule is chosen per row by its topic.
    """
    text = F.col("value")
    rule = (
        F.when(F.col("topic") == "order_csv", _csv_parts(text)[1])
        .when(F.col("topic") == "order_quoted", _quoted_parts(text)[1])
        .when(F.col("topic") == "order_json", _json_parts(text)[1])
    )
    msgs = frames.where(F.col("topic").isin("order_csv", "order_quoted", "order_json")).select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value")
    )
    marked = decode_once(
        msgs.select("topic", "partition", "offset", "value", rule.alias("reason")), ["topic", "partition", "offset", "value"]
    )
    return marked.where(F.col("reason").isNotNull())


def topic_ingest_quality(frames: DataFrame) -> DataFrame:
    """Per order topic and arrival hour: messages, valid, rejected and null values.

    One scan of the frames with the reject rule chosen by topic, then one
    grouped aggregate: the view an operator watches to see a producer start
    sending bad messages.
    """
    text = F.col("value")
    rule = (
        F.when(F.col("topic") == "order_csv", _csv_parts(text)[1])
        .when(F.col("topic") == "order_quoted", _quoted_parts(text)[1])
        .when(F.col("topic") == "order_json", _json_parts(text)[1])
    )
    msgs = frames.where(F.col("topic").isin("order_csv", "order_quoted", "order_json")).select(
        "topic", F.date_trunc("hour", "timestamp").alias("hour"), F.col("value").cast("string").alias("value")
    )
    marked = decode_once(msgs.select("topic", "hour", text.isNull().alias("_null"), rule.alias("_reason")), ["topic", "hour"])
    return marked.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_reason").isNull()).alias("valid"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
        F.count_if("_null").alias("null_values"),
    )
