"""Jobs over a folder of the project's Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder/<table>.parquet`` and returns the job's result as a DataFrame
(nothing is collected).  Jobs that write tables place them under the
session's shared checkpoint folder (``spark.checkpoint.dir``), one fresh
sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import codes, timefmt
from tidepool.functions.named import register_date_format_function
from tidepool.operators import aggregate, distinct, enrich, latest, replay, versions, windows
from tidepool.plans import compaction, database_mirror, feed, history, loads, mirror, repair, warehouse
from tidepool.schemas import FRAME_SCHEMA, ORDER_COLUMNS, TABLE_SCHEMAS
from tidepool.session import configure, shared_dir
from tidepool.sources import baskets, catalog, changelog_topic, changes, orders, topics
from tidepool.streaming import queries as streaming
from tidepool.streaming.revisions import MinuteRevisions

# Cut-off used by the publishing jobs when none is given.
DEFAULT_CUTOFF = "2025-06-02 12:00:00"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` read as a batch DataFrame with its fixed schema (session settings pinned first)."""
    configure(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def frames(spark: SparkSession, folder: str, name: str = "order_messages") -> DataFrame:
    """Topic frames stored in ``folder`` (order messages by default)."""
    configure(spark)
    return topics.read_frames(spark, f"{folder.rstrip('/')}/{name}.parquet")


def valid_csv_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed orders of the CSV topic, with their position and arrival time."""
    return orders.csv_orders(frames(spark, folder))


# ---- user amount events -------------------------------------------------------------


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null amounts and rows per user."""
    return aggregate.group_count(table(spark, folder, "user_events"), ["user_id"], "amount")


def user_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts and event count per user."""
    return aggregate.user_amount_totals(table(spark, folder, "user_events"))


def user_minute_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amount totals per user and event-time minute."""
    return aggregate.user_minute_amounts(table(spark, folder, "user_events"))


def with_processing_time(spark: SparkSession, folder: str, clock: str | None = "2025-06-04 00:00:00") -> DataFrame:
    """User events with a processing-time column (fixed clock by default, else the batch's time)."""
    ev = table(spark, folder, "user_events").select("user_id", "amount", "ts")
    stamp = F.to_timestamp(F.lit(clock)) if clock is not None else None
    return timefmt.with_processing_time(ev, "proctime", stamp)


def named_function_query(spark: SparkSession, folder: str) -> DataFrame:
    """Events per user and day through the registered ``my_date_format`` SQL function."""
    name = register_date_format_function(spark)
    table(spark, folder, "user_events").createOrReplaceTempView("user_events")
    return spark.sql(
        f"SELECT user_id, {name}(ts, 'yyyy-MM-dd') AS day, count(*) AS events "
        f"FROM user_events GROUP BY user_id, {name}(ts, 'yyyy-MM-dd')"
    )


# ---- words ---------------------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of frequencies per exact word."""
    return aggregate.word_count(table(spark, folder, "word_freq"))


def view_sql(
    spark: SparkSession,
    folder: str,
    sql: str = "SELECT word, SUM(frequency) AS frequency FROM word_freq GROUP BY word",
    views: tuple[str, ...] = ("word_freq", "order_messages"),
) -> DataFrame:
    """Register tables under their names and run caller-supplied Spark SQL over them."""
    return catalog.view_sql(spark, sql, **{name: table(spark, folder, name) for name in views})


# ---- topics --------------------------------------------------------------------------


def topic_text_scan(spark: SparkSession, folder: str, topic: str = "order_csv") -> DataFrame:
    """Every message of one topic as text, with partition, offset and arrival time."""
    return topics.topic_text_scan(frames(spark, folder), topic)


def topic_replay_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV topic replayed from partition 0 offset 1000 and partition 1 offset 0; other partitions from the start."""
    return topics.topic_replay_offsets(frames(spark, folder), "order_csv", {0: 1000, 1: 0})


def topic_replay_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON topic replayed in each partition from its first message at or after 2 June 2025 00:00 UTC."""
    return topics.topic_replay_timestamp(frames(spark, folder), "order_json", "2025-06-02 00:00:00")


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of both topic tables: messages, offset range, gaps, time range and null values."""
    return topics.topic_partition_offsets(frames(spark, folder), frames(spark, folder, "changelog_messages"))


# ---- order ingest --------------------------------------------------------------------

_POS_FIELDS = ["partition", "offset", *ORDER_COLUMNS]


def _accepted(decoded: DataFrame, on_error: str, rejects_to: str | None) -> DataFrame:
    """The valid rows of decoded messages.

    Rejects, with their position, text and reason, are written as Parquet to
    the new folder ``rejects_to`` if it is given.  With ``on_error="fail"`` the
    first one stops the job instead.
    """
    valid, rejects = orders.split_rejects(decoded, on_error)
    if rejects_to is not None:
        rejects.write.parquet(rejects_to)
    return valid


def topic_csv_ingest(
    spark: SparkSession, folder: str, on_error: str = "quarantine", rejects_to: str | None = None
) -> DataFrame:
    """Typed CSV orders with their position; rejects go to ``rejects_to`` or, with ``on_error="fail"``, stop the job."""
    return _accepted(orders.decode_csv_orders(frames(spark, folder)), on_error, rejects_to).select(*_POS_FIELDS)


def quoted_order_ingest(
    spark: SparkSession, folder: str, on_error: str = "quarantine", rejects_to: str | None = None
) -> DataFrame:
    """Valid orders of the fully quoted topic with their position; text parts kept as sent, rejects as in ``topic_csv_ingest``."""
    return _accepted(orders.decode_quoted_orders(frames(spark, folder)), on_error, rejects_to).select(*_POS_FIELDS)


def topic_json_ingest(
    spark: SparkSession, folder: str, on_error: str = "quarantine", rejects_to: str | None = None
) -> DataFrame:
    """Valid orders of the JSON topic (id, order_flag, create_time) with their position; rejects as in ``topic_csv_ingest``."""
    valid = _accepted(orders.decode_json_orders(frames(spark, folder)), on_error, rejects_to)
    return valid.select("partition", "offset", "id", "order_flag", "create_time")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every order message the CSV, quoted or JSON decoder rejects, with position, text and reason."""
    return orders.ingest_rejects(frames(spark, folder))


def topic_ingest_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, valid, rejected and null values per order topic and arrival hour."""
    return orders.topic_ingest_quality(frames(spark, folder))


def order_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id: the first message that carried it, plus how many valid copies arrived."""
    return latest.order_message_dedup(valid_csv_orders(spark, folder))


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, quantity and amount per channel over every valid CSV order."""
    return aggregate.channel_totals(valid_csv_orders(spark, folder))


def order_channel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, quantity and amount per channel and event-time hour of the valid CSV orders."""
    return aggregate.channel_hourly_totals(valid_csv_orders(spark, folder))


def ingest_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time minute: rows, greatest arrival lag and rows arriving over a minute late."""
    return aggregate.ingest_lag_report(valid_csv_orders(spark, folder))


def order_channel_retract_view(spark: SparkSession, folder: str) -> DataFrame:
    """usercode and order_flag of each valid CSV order, flagged as additions (append-only input)."""
    return valid_csv_orders(spark, folder).select(
        "partition", "offset", "usercode", "order_flag", F.lit(True).alias("is_add")
    )


# ---- windows -------------------------------------------------------------------------


def hourly_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of event time: orders, quantity, amount, exact distinct statuses and users."""
    return _hourly_totals(valid_csv_orders(spark, folder))


def _hourly_totals(valid: DataFrame) -> DataFrame:
    """Hourly window totals with exact distinct statuses and users."""
    rows = valid.where(F.col("create_time").isNotNull())
    # Summed per status and user first: two distinct counts copy each row that they read.
    summed = rows.groupBy(F.window("create_time", "1 hour").alias("_w"), "status", "usercode").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("order_num").cast("bigint")).alias("quantity"), F.sum("amount").alias("amount")
    )
    return (
        summed.groupBy("_w")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
            F.count_distinct("status").alias("statuses"),
            F.count_distinct("usercode").alias("users"),
        )
        .select(F.col("_w.start").alias("window_start"), "orders", "quantity", "amount", "statuses", "users")
    )


def hourly_approx_users(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly order counts with a HyperLogLog estimate of distinct users (about 1% error)."""
    return windows.tumble_totals(
        valid_csv_orders(spark, folder), "create_time", "1 hour", "amount",
        approx={"approx_users": "usercode"},
    ).select("window_start", "orders", "approx_users")


def active_buyers_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour with an order: orders of the last 24 hours and about how many users placed them, from stored summaries."""
    work, _ = run_folder(spark, "buyers")
    summaries = distinct.StoredSummaries(spark, work)
    summaries.add(valid_csv_orders(spark, folder), "create_time", "usercode", "all")
    return summaries.over_hours(24).withColumnRenamed("distinct", "approx_buyers")


def tumble_drop_late(spark: SparkSession, folder: str, delay_seconds: float = 3.0) -> DataFrame:
    """One-hour totals as a stream fed one arrival minute per micro-batch would emit them."""
    rows = valid_csv_orders(spark, folder).where(F.col("create_time").isNotNull())
    rows = rows.withColumn("_batch", F.floor(F.unix_seconds("timestamp") / 60))
    flagged = windows.micro_batch_late_flags(rows, "create_time", "_batch", "1 hour", delay_seconds)
    return windows.late_window_totals(flagged, "amount").select("window_start", "orders", "amount", "dropped")


def ascending_watermark_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: orders kept and dropped under a watermark that follows each record in arrival order."""
    return windows.ascending_minute_totals(valid_csv_orders(spark, folder)).select(
        "window_start", "orders", "amount", "dropped"
    )


def late_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute partition: rows that arrived after the partition was due for publishing."""
    return windows.late_partition_rows(valid_csv_orders(spark, folder)).select("dt", "h", "m", "late_rows", "rows")


# ---- basket files --------------------------------------------------------------------


def basket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid basket lines typed as user_id, product, amount and ts, with path and line number."""
    valid, _ = baskets.csv_file_scan(table(spark, folder, "basket_files"))
    return valid


def csv_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Basket lines read with the fixed four-column schema; rejected lines are set aside."""
    return basket_rows(spark, folder)


def basket_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window: rows, amount and exact distinct products of the basket lines."""
    return windows.basket_window_report(basket_rows(spark, folder))


def approx_window_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: rows and amount with a HyperLogLog estimate of distinct products."""
    return windows.tumble_totals(
        basket_rows(spark, folder), "ts", "1 minute", "amount",
        count_name="order_num", value_name="total_amount",
        approx={"approx_products": "product"},
    ).select("window_start", "order_num", F.col("total_amount").cast("bigint").alias("total_amount"), "approx_products")


# ---- dimensions ----------------------------------------------------------------------


def user_dimension_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each user, with how many versions exist."""
    return latest.user_dimension_latest(table(spark, folder, "users"))


def order_wide_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV order with its newest user row and its commodity (left joins, all text)."""
    text_orders = orders.decode_csv_text_orders(frames(spark, folder))
    return enrich.order_wide(text_orders, table(spark, folder, "users"), table(spark, folder, "commodities"))


def order_user_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV order with its user's phone and address as they stood at the order's time.

    The quoted orders carry these data, so each of them is a version of its user.
    """
    known = orders.split_rejects(orders.decode_quoted_orders(frames(spark, folder)))[0]
    history = enrich.user_versions(known)
    joined = versions.join_as_of(topic_csv_ingest(spark, folder), history, "usercode", "create_time", ["user_phone", "user_addr", "user_since"])
    return joined.select(*_POS_FIELDS, "version.*")


def wide_order_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """CSV orders whose user or commodity is missing from the dimensions."""
    text_orders = orders.decode_csv_text_orders(frames(spark, folder))
    return enrich.wide_order_unmatched(text_orders, table(spark, folder, "users"), table(spark, folder, "commodities"))


# ---- captured changes ----------------------------------------------------------------


def cdc_capture_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Captured change events of the listed tables only."""
    return changes.cdc_capture_filter(table(spark, folder, "db_changes"))


def changelog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One captured change event per log position: its first delivery."""
    return changes.dedup_changes(table(spark, folder, "db_changes"))


def cdc_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct change events per source table, operation and capture hour."""
    return aggregate.cdc_change_counts(table(spark, folder, "db_changes"))


def cdc_table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The captured team table as a changelog: snapshot inserts, then changes, two rows per update."""
    rows = changes.team_changelog_text(table(spark, folder, "db_changes"))
    return rows.select(
        "team_id",
        "team_name",
        timefmt.parse_event_time("create_time", "yyyy-MM-dd HH:mm:ss").alias("create_time"),
        timefmt.parse_event_time("update_time", "yyyy-MM-dd HH:mm:ss").alias("update_time"),
        "op",
        "seq",
    )


def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The team table as it stands after every captured change."""
    return replay.cdc_current_state(table(spark, folder, "db_changes"))


def cdc_state_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """The team table as it stood at ``as_of``, from the changes captured by then."""
    return replay.cdc_current_state(table(spark, folder, "db_changes"), captured_until=as_of)


def team_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every captured team, with the log positions and times between which it was valid."""
    return versions.team_versions(table(spark, folder, "db_changes"))


def changelog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Team changes that contradict the table state at their position."""
    return replay.changelog_audit(table(spark, folder, "db_changes"))


def time_partition_keys(spark: SparkSession, folder: str, day_fmt: str = timefmt.DAY_COMPACT) -> DataFrame:
    """Team changelog rows with compact day, hour and minute partition values of their creation time."""
    rows = cdc_table_changelog(spark, folder).select("seq", "op", "create_time")
    return timefmt.time_partition_keys(rows, "create_time", ("ts_date", "ts_hour", "ts_minute"), day_fmt)


def team_history_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Team changes per minute partition of their creation time and label, to size the history's partitions."""
    keyed = time_partition_keys(spark, folder).where(F.col("ts_date").isNotNull())
    return keyed.groupBy("ts_date", "ts_hour", "ts_minute", codes.change_label("op").alias("op")).agg(F.count("*").alias("changes"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How captured orders moved between statuses: transitions and orders per status pair."""
    return replay.order_status_transitions(table(spark, folder, "db_changes"))


def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and status: how many captured orders got it, how many still have it, and how long the others kept it."""
    return versions.order_status_durations(table(spark, folder, "db_changes"))


def cdc_orders_retract_view(spark: SparkSession, folder: str) -> DataFrame:
    """The captured orders table as a retract stream: each change with its add flag and typed fields."""
    return replay.order_changelog(table(spark, folder, "db_changes")).drop("sub")


# ---- changelog topic -----------------------------------------------------------------


def changelog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changelog topic messages as rows: position, data fields and code."""
    return changelog_topic.changelog_flatten(frames(spark, folder, "changelog_messages"))


def retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog messages with an add/retract flag per row."""
    return changelog_rows(spark, folder).select(
        "partition", "offset", "team_id", "team_name", "create_time", "update_time", "op",
        codes.is_add("op").alias("is_add"),
    )


def changelog_label(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog messages labelled INSERT, UPDATE or DELETE from their code."""
    return changelog_rows(spark, folder).select(
        "partition", "offset", F.col("op").alias("op_code"), codes.change_label("op").alias("op")
    )


def changelog_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The team table rebuilt from the changelog topic in offset order."""
    return replay.changelog_current_state(changelog_rows(spark, folder))


def history_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The team table rebuilt from labelled history rows; equals the replayed current state."""
    hist = changes.team_changelog_text(table(spark, folder, "db_changes")).withColumnRenamed("op", "op_code")
    return replay.history_current_state(hist)


# ---- warehouse loads and streams -----------------------------------------------------
#
# These jobs write: every run gets its own folder under the shared checkpoint
# folder and its own table names, and returns what a reader then sees.


def run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (folder, suffix) for one run of a writing job."""
    suffix = uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/{name}-{suffix}", suffix


def stream_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A table of ``folder`` read as a stream; if it is a folder, each of its files is one arrival."""
    configure(spark)
    return topics.stream_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schema)


def order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The order frames of ``folder`` as a stream."""
    configure(spark)
    return topics.stream_frames(spark, f"{folder.rstrip('/')}/order_messages.parquet")


def _minute_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct minute partitions of the valid typed orders."""
    valid = valid_csv_orders(spark, folder).where(F.col("create_time").isNotNull())
    keyed = timefmt.time_partition_keys(valid, "create_time")
    return keyed.select("dt", "h", "m").distinct()


def partition_time(spark: SparkSession, folder: str, template: str = warehouse.MINUTE_TEMPLATE) -> DataFrame:
    """Each minute partition of the typed orders with its start rebuilt from the template."""
    return warehouse.with_partition_start(_minute_parts(spark, folder), template)


def partitions_ready(
    spark: SparkSession,
    folder: str,
    watermark: str | None = None,
    delay_seconds: float = 0.0,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Minute partitions due for publishing under watermark W and delay D.

    W defaults to the greatest create_time among the orders that arrived by
    ``cutoff``; it is one scalar, computed first and used as a literal.
    """
    if watermark is None:
        wm_row = (
            valid_csv_orders(spark, folder)
            .where(F.col("timestamp") <= F.to_timestamp(F.lit(cutoff)))
            .agg(F.max(F.unix_micros("create_time")).alias("w"))
            .collect()[0]
        )
        wm = F.timestamp_micros(F.lit(wm_row.w)) if wm_row.w is not None else F.lit(None).cast("timestamp")
    else:
        wm = F.to_timestamp(F.lit(watermark))
    return warehouse.partitions_ready(partition_time(spark, folder), wm, delay_seconds)


_TABLE_COLUMNS = [*ORDER_COLUMNS, "dt", "h", "m"]


def _order_load(spark: SparkSession, folder: str, name: str, **kw) -> loads.OrderLoad:
    """Run an order load into a fresh folder and table of this run."""
    work, suffix = run_folder(spark, name)
    return loads.order_load(
        spark, order_stream(spark, folder),
        table=f"{name}_{suffix}", location=f"{work}/table", checkpoint=f"{work}/checkpoint", **kw,
    )


def typed_orders_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed CSV orders loaded into minute partitions of their own event time, all published."""
    load = _order_load(spark, folder, "typed_orders", decode="csv")
    return loads.read_table(spark, load.table, _TABLE_COLUMNS)


def order_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The typed order table merged into hour partitions: rows, sums and files per hour."""
    load = _order_load(spark, folder, "compacted_orders", decode="csv")
    hours = compaction.HourCompaction(spark, load.table, f"{load.table}_hourly", f"{load.location}_hourly")
    hours.run()
    hours.drop_merged()
    return compaction.hour_report(spark.table(hours.target))


def repair_order_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reload the minute partitions of a typed order table that differ from the CSV topic; returns what was wrong with them."""
    work, _ = run_folder(spark, "order_repair")
    return repair.repair_table(spark, table, loads.typed_order_rows(frames(spark, folder)), ORDER_COLUMNS, work)


def typed_orders_narrow_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Only usercode and order_flag of the typed CSV orders, minute-partitioned and published."""
    load = _order_load(spark, folder, "narrow_orders", decode="csv", columns=["usercode", "order_flag"])
    return loads.read_table(spark, load.table, ["usercode", "order_flag", "dt", "h", "m"])


def raw_orders_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted orders stamped with arrival time, loaded into minute partitions and published."""
    load = _order_load(spark, folder, "raw_orders", decode="quoted", restamp_arrival=True)
    return loads.read_table(spark, load.table, _TABLE_COLUMNS)


def catalog_table_readback(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The typed order table as a catalog reader sees it while loading has reached ``cutoff``."""
    load = _order_load(spark, folder, "readback_orders", decode="csv", until=cutoff, final_flush=False)
    return loads.read_table(spark, load.table, _TABLE_COLUMNS)


def publish_to_catalog(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The catalog's partition list after loading up to ``cutoff`` (due partitions only)."""
    load = _order_load(spark, folder, "published_orders", decode="csv", until=cutoff, final_flush=False)
    return warehouse.catalog_partitions(spark, load.table)


def restartable_order_ingest(spark: SparkSession, folder: str, trigger_every: str = "10 seconds") -> DataFrame:
    """Typed CSV orders ingested with their positions; a restart neither loses nor repeats rows.

    Partitions follow the arrival minute and are published once complete
    (watermark past their end).  The run is started twice on one checkpoint:
    the second start finds nothing new and must leave the table unchanged.
    """
    work, suffix = run_folder(spark, "restartable_orders")
    table = f"restartable_orders_{suffix}"
    for _ in range(2):
        loads.order_load(
            spark, order_stream(spark, folder), decode="csv", table=table,
            location=f"{work}/table", checkpoint=f"{work}/checkpoint",
            by_arrival=True, delay_seconds=60.0, trigger={"processingTime": trigger_every},
        )
    return spark.table(table).select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), *ORDER_COLUMNS
    )


USER_EVENT_SCHEMA = TABLE_SCHEMAS["user_events"]


def user_amounts_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """User amounts streamed into a minute-partitioned ORC table, published as event time passes."""
    work, suffix = run_folder(spark, "user_amounts")
    table = f"user_amounts_{suffix}"
    loads.user_amount_load(
        spark, stream_table(spark, folder, "user_events", USER_EVENT_SCHEMA),
        table=table, location=f"{work}/table", checkpoint=f"{work}/checkpoint",
    )
    return spark.table(table).select("user_id", "order_amount", "dt", "h", "m")


def partitioned_stream_insert(spark: SparkSession, folder: str) -> DataFrame:
    """User events appended by a stream to a dt/h/m-partitioned folder, read back from its files."""
    work, _ = run_folder(spark, "user_events_insert")
    location = f"{work}/table"
    loads.user_amount_load(
        spark, stream_table(spark, folder, "user_events", USER_EVENT_SCHEMA),
        table=None, location=location, checkpoint=f"{work}/checkpoint", fmt="parquet", amount_name="amount",
    )
    schema = "user_id string, amount double, src_file string, src_row bigint, ts timestamp, dt string, h string, m string"
    return spark.read.schema(schema).parquet(location).select("user_id", "amount", "dt", "h", "m")


CHANGE_SCHEMA = TABLE_SCHEMAS["db_changes"]
_HISTORY_COLUMNS = ["team_id", "team_name", "create_time", "update_time", "op", "op_code"]


def _team_history(spark: SparkSession, folder: str, name: str, captured_until: str | None, final_flush: bool):
    """Run both history queries (changes to topic, topic to history) into fresh folders."""
    work, suffix = run_folder(spark, name)
    events = stream_table(spark, folder, "db_changes", CHANGE_SCHEMA).where(
        (F.col("source_db") == "test") & (F.col("source_table") == "team")
    )
    if captured_until is not None:
        events = events.where(F.col("captured_at") <= F.to_timestamp(F.lit(captured_until)))
    topic = f"{work}/topic"
    history.publish_changelog(spark, events, topic, f"{work}/checkpoint-topic")
    table = history.history_table(spark, f"history_{suffix}", "team_history", "seq bigint", f"{work}/warehouse")
    msgs = spark.readStream.schema(FRAME_SCHEMA + ", seq bigint").parquet(topic)
    sink = history.history_load(
        spark, msgs, table=table, positions=["seq", "op_code"], carry=["seq"],
        checkpoint=f"{work}/checkpoint-history", final_flush=final_flush,
    )
    return table, sink


def cdc_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Captured team changes through the changelog topic into the labelled, published history."""
    table, _ = _team_history(spark, folder, "cdc_history", None, True)
    return spark.table(table).select(*_HISTORY_COLUMNS, "seq", *history.HISTORY_PARTITIONS)


def publish_success_markers(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """History partitions holding a success marker after loading changes captured up to ``cutoff``."""
    _, sink = _team_history(spark, folder, "marked_history", cutoff, False)
    marked = warehouse.marked_partitions(spark, sink.location, history.HISTORY_PARTITIONS)
    return spark.createDataFrame(marked, "ts_date string, ts_hour string, ts_minute string")


def changelog_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog topic read back, labelled and loaded into the published history."""
    work, suffix = run_folder(spark, "changelog_history")
    table = history.history_table(
        spark, f"history_{suffix}", "team_history", "`partition` int, `offset` bigint", f"{work}/warehouse"
    )
    msgs = topics.stream_frames(spark, f"{folder.rstrip('/')}/changelog_messages.parquet")
    history.history_load(
        spark, msgs, table=table, positions=["partition", "offset"], carry=["partition", "offset"],
        checkpoint=f"{work}/checkpoint",
    )
    return spark.table(table).select(*_HISTORY_COLUMNS, "partition", "offset", *history.HISTORY_PARTITIONS)


def cdc_team_to_changelog_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Team changes written as changelog messages to the topic stand-in, read back."""
    work, _ = run_folder(spark, "team_changelog_topic")
    events = changes.table_events(table(spark, folder, "db_changes"), "test", "team")
    msgs = history.team_changelog_messages(events)
    msgs.write.mode("overwrite").partitionBy("partition").parquet(f"{work}/topic")
    back = spark.read.schema(msgs.schema).parquet(f"{work}/topic")
    return back.select("seq", "op", "team_id", "key", "value")


def cdc_orders_to_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the captured orders table kept in a minute-partitioned ORC mirror."""
    work, suffix = run_folder(spark, "orders_mirror")
    table = mirror.mirror_table(spark, f"mirror_{suffix}", "orders", f"{work}/warehouse")
    events = stream_table(spark, folder, "db_changes", CHANGE_SCHEMA).where(
        (F.col("source_db") == "test") & (F.col("source_table") == "orders")
    )
    mirror.mirror_load(spark, events, table, f"{work}/work", f"{work}/checkpoint")
    return spark.table(table).select(*ORDER_COLUMNS, "dt", "h", "m")


def cdc_database_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every captured table with a known key field, kept by one stream."""
    work, _ = run_folder(spark, "database_mirror")
    events = stream_table(spark, folder, "db_changes", CHANGE_SCHEMA)
    return database_mirror.mirror_database(spark, events, f"{work}/tables", f"{work}/checkpoint").rows()


def clean_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All order topics as one stream of JSON orders, without messages that were sent again within the hour."""
    work, _ = run_folder(spark, "order_feed")
    return feed.order_feed(spark, order_stream(spark, folder), f"{work}/feed", f"{work}/checkpoint").messages()


def order_minute_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute's order totals as published when event time passed it, and again for every late order."""
    work, _ = run_folder(spark, "minute_revisions")
    revisions = MinuteRevisions(spark, f"{work}/totals")
    loads.run_stream(orders.csv_orders(order_stream(spark, folder)), revisions, f"{work}/checkpoint")
    return revisions.revisions(ended=True)


def unified_orders_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The orders of all topics in one minute-partitioned table that holds each order once."""
    work, suffix = run_folder(spark, "unified_orders")
    decoded = orders.decode_all_orders(frames(spark, folder))
    # Decoded once for both tables; only rejects need their text.
    decoded = decoded.withColumn("value", F.when(F.col("reject").isNotNull(), F.col("value"))).persist()
    try:
        valid, rejects = orders.split_rejects(decoded)
        rejects.write.mode("overwrite").parquet(f"{work}/rejects")
        rows = timefmt.time_partition_keys(orders.first_messages(valid), "create_time")
        name = f"unified_orders_{suffix}"
        columns = ", ".join(f"{c} {t}" for c, t in rows.dtypes if c not in warehouse.MINUTE_PARTITIONS)
        warehouse.external_table(spark, name, columns, f"{work}/table")
        repair.replace_partitions(spark, name, rows, warehouse.MINUTE_PARTITIONS)
    finally:
        decoded.unpersist()
    return spark.table(name)


def commodity_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's orders, buyers, quantity and amount per commodity over all topics, ranked by amount."""
    valid = orders.split_rejects(orders.decode_all_orders(frames(spark, folder)))[0]
    return aggregate.commodity_sales(orders.first_messages(valid), table(spark, folder, "commodities"))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of parsed JSON order messages per channel; the final state."""
    work, _ = run_folder(spark, "running_count")
    valid, _ = orders.split_rejects(orders.decode_json_orders(order_stream(spark, folder)))
    return streaming.running_count(spark, valid, ["order_flag"], f"{work}/updates", f"{work}/checkpoint")


def stream_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (usercode, order_flag) of the CSV order stream, emitted once."""
    work, _ = run_folder(spark, "distinct_pairs")
    valid = orders.csv_orders(order_stream(spark, folder))
    return streaming.stream_distinct(spark, valid, ["usercode", "order_flag"], f"{work}/out", f"{work}/checkpoint")


def json_order_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id of the JSON order stream once.

    Only the id decides: a message counts when it is a JSON object whose id
    is present and an integer; the other fields are not checked.
    """
    work, _ = run_folder(spark, "distinct_ids")
    valid, _ = orders.split_rejects(orders.decode_json_orders(order_stream(spark, folder), schema="id bigint"))
    ids = valid.where(F.col("id").isNotNull())
    return streaming.stream_distinct(spark, ids, ["id"], f"{work}/out", f"{work}/checkpoint")
