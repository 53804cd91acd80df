"""The team changelog topic: ``{"data": {...}, "op": CODE}`` messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.jsontext import STRICT_JSON, is_one_object
from tidepool.schemas import CHANGELOG_MESSAGE_SCHEMA, TEAM_COLUMNS
from tidepool.sources.orders import decode_once

# DuckDB statements of the same results over ``changelog_messages``.
CHANGELOG_LABEL_SQL = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM changelog_messages
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT "partition", "offset", v->>'op' AS op_code,
       CASE WHEN v->>'op' IN ('-U', '+U') THEN 'UPDATE' WHEN v->>'op' = '-D' THEN 'DELETE' ELSE 'INSERT' END AS op
FROM m
"""

CHANGELOG_CURRENT_TEAMS_SQL = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM changelog_messages
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
touch AS (
    SELECT CAST(v->'data'->>'team_id' AS BIGINT) AS k, "partition", "offset",
           coalesce(v->>'op' <> '-D', true) AS store, v->'data' AS d
    FROM m WHERE coalesce(v->>'op' <> '-U', true)
),
last AS (
    SELECT k, arg_max(store, ("partition", "offset")) AS store, arg_max(d, ("partition", "offset")) AS d
    FROM touch WHERE k IS NOT NULL GROUP BY k
)
SELECT k AS team_id, d->>'team_name' AS team_name, d->>'create_time' AS create_time, d->>'update_time' AS update_time
FROM last WHERE store
"""

CHANGELOG_RETRACT_FLAGS_SQL = """
WITH m AS (
    SELECT "partition", "offset", decode(value) AS v FROM changelog_messages
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT "partition", "offset", CAST(v->'data'->>'team_id' AS BIGINT) AS team_id, v->'data'->>'team_name' AS team_name,
       v->'data'->>'create_time' AS create_time, v->'data'->>'update_time' AS update_time,
       v->>'op' AS op, coalesce(v->>'op' NOT IN ('-U', '-D'), true) AS is_add
FROM m
"""


def decode_changelog(frames: DataFrame) -> DataFrame:
    """Changelog messages as rows with a ``reject`` reason.

    Columns: ``partition, offset, timestamp, value`` (text), the data fields
    (times stay text; missing fields null), ``op`` (raw code, null kept) and
    ``reject`` (null value or text that is not a JSON object).
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(
        text,
        CHANGELOG_MESSAGE_SCHEMA + ", _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"} | STRICT_JSON,
    )
    reject = (
        F.when(text.isNull(), F.lit("null value"))
        .when(parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_one_object(text), F.lit("malformed json"))
    )
    return decode_once(
        frames.select(
            "partition",
            "offset",
            "timestamp",
            text.alias("value"),
            *[parsed["data"][c].alias(c) for c in TEAM_COLUMNS],
            parsed["op"].alias("op"),
            reject.alias("reject"),
        ),
        ["partition", "offset", "timestamp", "value"],
    )


def changelog_flatten(frames: DataFrame) -> DataFrame:
    """Append-only rows of the valid messages: position, data fields and ``op``."""
    return (
        decode_changelog(frames)
        .where(F.col("reject").isNull())
        .select("partition", "offset", "timestamp", *TEAM_COLUMNS, "op")
    )
