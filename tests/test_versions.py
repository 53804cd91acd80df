"""Row versions and as-of joins against sequential versions. All rows are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from tests import helpers
from tidepool import jobs
from tidepool.operators import replay, versions
from tidepool.schemas import TABLE_SCHEMAS

START = dt.datetime(2025, 6, 1)


def random_changes(count, seed=4):
    """Team changes with a hot key, changed keys, missing images, missing keys and repeated deliveries."""
    pick, rows = random.Random(seed), []
    for seq in range(count):
        def image():
            if pick.random() < 0.05:
                return None
            team = {"team_id": pick.choice([1, 1, 1, 2, 3, 4]), "team_name": f"n{seq}", "create_time": pick.choice(["2025-06-01 00:00:00", "soon"])}
            return json.dumps(team if pick.random() > 0.05 else {"team_name": "lost"})

        op = pick.choice("rcuuud")
        row = (seq, "test", "team", op, START + dt.timedelta(minutes=seq), image() if op in "ud" else None, image() if op in "rcu" else None)
        rows += [row] + [(*row[:4], row[4] + dt.timedelta(hours=1), *row[5:])] * (pick.random() < 0.1)
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("seq_bucket", [1, 7, 1 << 20])
def test_versions_are_the_table_after_each_event(spark, seq_bucket):
    rows = random_changes(120)
    changes = spark.createDataFrame(rows, TABLE_SCHEMAS["db_changes"])
    found = versions.team_versions(changes, seq_bucket).collect()
    events = helpers.team_events([dict(zip(["seq", "source_db", "source_table", "op", "captured_at", "before", "after"], row)) for row in rows])
    for n, event in enumerate(events, 1):
        state = {key: image["team_name"] for key, image in helpers.replay(events[:n]).items()}
        valid = [(v.team_id, v.team_name) for v in found if v.from_seq <= event["seq"] and (v.to_seq is None or v.to_seq > event["seq"])]
        assert dict(valid) == state and len(valid) == len(state)
    current = sorted((v.team_id, v.team_name, v.create_time) for v in found if v.is_current)
    assert current == sorted((r.team_id, r.team_name, r.create_time) for r in replay.cdc_current_state(changes).collect())
    assert all((v.to_seq is None) == v.is_current == (v.valid_to is None) for v in found)


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600])
def test_facts_get_the_version_valid_at_their_time(spark, bucket_seconds):
    pick = random.Random(6)
    times = [START + dt.timedelta(seconds=s) for s in range(600)]
    # One user has most versions and facts; some facts lack a user or a time, or come before any version.
    users = ["hot"] * 8 + ["rare", "new"]
    known = sorted({(pick.choice(users[:9]), pick.choice(times[50:])) for _ in range(200)})
    facts = [(i, pick.choice([*users, None]), pick.choice([*times, None]), "x") for i in range(400)]
    history = spark.createDataFrame([(u, t, f"{u}@{t}") for u, t in known], "u string, t timestamp, v string")
    joined = versions.join_as_of(spark.createDataFrame(facts, "i long, u string, t timestamp, v string"), history, "u", "t", ["v"], bucket_seconds)
    got = {r.i: r.version and r.version.v for r in joined.collect()}
    for i, user, time, _ in facts:
        before = [t for u, t in known if user is not None and time is not None and u == user and t <= time]
        assert got[i] == (f"{user}@{max(before)}" if before else None)
    assert joined.count() == len(facts)


def test_adding_a_version_changes_no_earlier_order(spark, odd):
    rows = jobs.order_user_as_of(spark, odd)
    assert rows.where("user_since > create_time").isEmpty() and not rows.where("user_since is not null").isEmpty()


def test_an_order_stays_in_a_status_until_it_gets_another_or_leaves(spark):
    def row(seq, op, before, after):
        image = lambda values: None if values is None else json.dumps({"id": values[0], "status": values[1]})
        return (seq, "test", "orders", op, START + dt.timedelta(seconds=seq), image(before), image(after))

    events = [
        row(0, "r", None, (1, "new")), row(1, "c", None, (2, "new")), row(4, "u", (2, "new"), (2, "new")), row(7, "u", (2, "new"), (2, None)),
        row(10, "u", (2, None), (2, "paid")), row(11, "u", (1, "new"), (1, "paid")), row(14, "u", (2, "paid"), (3, "paid")), row(20, "d", (3, "paid"), None),
        row(30, "c", None, (3, "paid")),
    ]
    changes = spark.createDataFrame(events, TABLE_SCHEMAS["db_changes"])
    for seq_bucket in (1, 5, 1 << 20):
        found = {r.status: tuple(r)[2:] for r in versions.order_status_durations(changes, seq_bucket).collect()}
        # Paid: order 2 for 4 s, order 3 for 6 s, and orders 1 and 3 until now.
        assert found == {"new": (2, 0, 9.0, 9.0), "paid": (4, 2, 4.0, 6.0)}
