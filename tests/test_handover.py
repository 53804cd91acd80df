"""Reading a table while it changes, and distinct counts from stored summaries. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import helpers
from tests.test_versions import random_changes
from tidepool.operators import distinct
from tidepool.plans.handover import SnapshotHandover
from tidepool.schemas import TABLE_SCHEMAS, TEAM_IMAGE_SCHEMA
from tidepool.sources.changes import table_events


def test_changes_during_the_snapshot_are_neither_lost_nor_doubled(spark, scratch):
    rows = random_changes(160, seed=11)
    names = ["seq", "source_db", "source_table", "op", "captured_at", "before", "after"]
    in_order = helpers.team_events([dict(zip(names, row)) for row in rows])
    events = table_events(spark.createDataFrame(rows, TABLE_SCHEMAS["db_changes"]), "test", "team").persist()
    log = lambda low, high: events.where((F.col("seq") > low) & (F.col("seq") <= high))
    pick, now, reads = random.Random(2), [20], []

    def position():
        return in_order[now[0] - 1]["seq"]

    def read(chunk):
        """Each row as it stood at some moment of the read, while the table went on changing."""
        reads.append(chunk)
        begun, now[0] = now[0], now[0] + 25
        states = [helpers.replay(in_order[:n]) for n in range(begun, now[0] + 1)]
        found = []
        for key in range(8):
            seen = pick.choice(states).get(key)
            if key % 3 == chunk and seen is not None:
                found.append((key, seen.get("team_name"), seen.get("create_time"), None))
        return spark.createDataFrame(found, TEAM_IMAGE_SCHEMA)

    handover = SnapshotHandover(spark, f"{scratch}/h", TEAM_IMAGE_SCHEMA, "team_id", 3)
    handover.take(0, read, position, log)
    with pytest.raises(RuntimeError):
        handover.changelog(events)
    # A restart goes on with the chunks that are not finished.
    handover = SnapshotHandover(spark, f"{scratch}/h", TEAM_IMAGE_SCHEMA, "team_id", 3)
    for chunk in range(3):
        handover.take(chunk, read, position, log)
    assert reads == [0, 1, 2]
    state = {}
    changelog = handover.changelog(events).collect()
    for row in sorted(changelog, key=lambda r: (r.seq, r.op == "+U")):
        if row.op in ("+I", "+U"):
            state[row.team_id] = row.team_name
        else:
            state.pop(row.team_id, None)
    assert state == {key: image["team_name"] for key, image in helpers.replay(in_order).items()}
    marks = handover.marks()
    for chunk, mark in marks.items():
        existing = {r.team_id: r.team_name for r in changelog if r.origin == "snapshot" and r.team_id % 3 == chunk}
        then = helpers.replay([e for e in in_order if e["seq"] <= mark])
        assert existing == {key: image["team_name"] for key, image in then.items() if key % 3 == chunk}


def test_stored_summaries_count_users_of_a_day(spark, scratch):
    start, pick = dt.datetime(2025, 6, 1), random.Random(3)
    rows = [(start + dt.timedelta(minutes=pick.randrange(0, 3 * 1440, 7)), pick.choice([None, "one", *map(str, range(900))])) for _ in range(4000)]
    rows.append((None, "lost"))
    orders = spark.createDataFrame(rows, "at timestamp, user string")
    stored = distinct.StoredSummaries(spark, f"{scratch}/s")
    stored.add(orders, "at", "user", "first")
    stored.add(orders, "at", "user", "first")
    before = {r.window_start: r for r in stored.over_hours().collect()}
    late = (start + dt.timedelta(hours=5), "late")
    stored.add(spark.createDataFrame([late], "at timestamp, user string"), "at", "user", "second")
    after = {r.window_start: r for r in stored.over_hours().collect()}
    for hour, row in after.items():
        users = [user for at, user in [*rows, late] if at is not None and hour - dt.timedelta(hours=23) <= at < hour + dt.timedelta(hours=1)]
        exact = len({*users} - {None})
        assert row.orders == len(users) and abs(row.distinct - exact) <= max(1, 0.05 * exact)
        changed = start + dt.timedelta(hours=5) <= hour < start + dt.timedelta(hours=29)
        assert (row == before[hour]) != changed
