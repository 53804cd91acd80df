"""Round trips: publishing then reading back loses nothing; a snapshot replays to itself."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import replay
from tidepool.plans.history import changelog_messages
from tidepool.schemas import DB_CHANGE_SCHEMA
from tidepool.sources import changelog_topic
from tidepool.sources.changes import snapshot_events

names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
rows = st.lists(
    st.tuples(st.integers(min_value=0, max_value=50), names, st.sampled_from(["+I", "-U", "+U", "-D"])),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_changelog_messages_round_trip(spark, data):
    t0 = dt.datetime(2025, 6, 1)
    changes = spark.createDataFrame(
        [(i, op, 0, t0, tid, name, "2025-06-01 00:00:00", None) for i, (tid, name, op) in enumerate(data)],
        "seq bigint, op string, sub int, captured_at timestamp, team_id bigint, team_name string, create_time string, update_time string",
    )
    msgs = changelog_messages(changes, ["team_id"], ["team_id", "team_name", "create_time", "update_time"], "t")
    frames = msgs.selectExpr(
        "cast(key as binary) as key", "cast(value as binary) as value", "topic", "partition", "offset", "timestamp"
    )
    back = changelog_topic.changelog_flatten(frames).collect()
    assert sorted((r.offset // 2, r.team_id, r.team_name, r.op) for r in back) == sorted(
        (i, tid, name, op) for i, (tid, name, op) in enumerate(data)
    )
    for m in msgs.collect():
        value = json.loads(m.value)
        assert set(value) == {"data", "op"} and set(value["data"]) == {"team_id", "team_name", "create_time", "update_time"}
        assert json.loads(m.key) == {"team_id": m.team_id}


def test_snapshot_replays_to_itself(spark):
    # A made-up team table snapshot.
    snap = spark.createDataFrame(
        [(1, "a", "2025-06-01 00:00:00", "2025-06-01 00:00:00"), (2, None, "2025-06-01 00:00:01", None)],
        "team_id bigint, team_name string, create_time string, update_time string",
    )
    events = snapshot_events(snap, "test", "team", dt.datetime(2025, 6, 1))
    state = replay.cdc_current_state(events.select(*[c.split(" ")[0] for c in DB_CHANGE_SCHEMA.split(", ")]))
    got = sorted((r.team_id, r.team_name) for r in state.collect())
    assert got == [(1, "a"), (2, None)]


ops = st.lists(
    st.tuples(st.sampled_from(["c", "u", "d"]), st.integers(min_value=1, max_value=4), st.integers(min_value=1, max_value=4)),
    min_size=1, max_size=20,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops, st.randoms(use_true_random=False))
def test_current_state_ignores_order_and_repeats(spark, script, rnd):
    t0 = dt.datetime(2025, 6, 1)

    def img(k, n):
        return json.dumps({"team_id": k, "team_name": f"v{n}", "create_time": "2025-06-01 00:00:00", "update_time": None})

    events = []
    for seq, (op, k, k2) in enumerate(script):
        if op == "c":
            events.append((seq, "test", "team", "c", t0, None, img(k, seq)))
        elif op == "u":
            events.append((seq, "test", "team", "u", t0, img(k, seq), img(k2, seq)))
        else:
            events.append((seq, "test", "team", "d", t0, img(k, seq), None))
    base = sorted(tuple(r) for r in replay.cdc_current_state(spark.createDataFrame(events, DB_CHANGE_SCHEMA)).collect())
    noisy = events + [e[:4] + (e[4] + dt.timedelta(seconds=1),) + e[5:] for e in rnd.sample(events, len(events) // 2)]
    rnd.shuffle(noisy)
    again = sorted(tuple(r) for r in replay.cdc_current_state(spark.createDataFrame(noisy, DB_CHANGE_SCHEMA)).collect())
    assert again == base
