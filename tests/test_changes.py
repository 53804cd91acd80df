"""Change capture: replayed state, audit and changelog topic against a sequential replay."""

import datetime as dt
import json

import pytest

from tests import helpers
from tidepool import jobs
from tidepool.operators import replay
from tidepool.schemas import DB_CHANGE_SCHEMA
from tidepool.sources import changes

TIME = "%Y-%m-%d %H:%M:%S"


def _t(s):
    if s is None:
        return None
    try:
        return dt.datetime.strptime(s, TIME)
    except ValueError:
        return None


def _as_rows(state):
    return {
        k: (v.get("team_name"), _t(v.get("create_time")), _t(v.get("update_time")))
        for k, v in state.items()
    }


@pytest.mark.parametrize("which", ["odd", "small"])
def test_current_state_matches_sequential_replay(spark, which, request):
    folder = request.getfixturevalue(which)
    evs = helpers.team_events(helpers.rows(f"{folder}/db_changes.parquet"))
    want = _as_rows(helpers.replay(evs))
    got = {r.team_id: (r.team_name, r.create_time, r.update_time) for r in jobs.cdc_current_state(spark, folder).collect()}
    assert got == want
    # The history form of the same changes gives the same table.
    hist = {r.team_id: (r.team_name, r.create_time, r.update_time) for r in jobs.history_current_state(spark, folder).collect()}
    assert hist == want


def test_state_as_of(spark, odd):
    cut = dt.datetime(2025, 6, 2, 12, 0, 0)
    evs = helpers.team_events(helpers.rows(f"{odd}/db_changes.parquet"))
    want = _as_rows(helpers.replay([e for e in evs if e["captured_at"].replace(tzinfo=None) <= cut]))
    got = {r.team_id: (r.team_name, r.create_time, r.update_time) for r in jobs.cdc_state_as_of(spark, odd).collect()}
    assert got == want


def _events(spark, rows):
    return spark.createDataFrame(rows, DB_CHANGE_SCHEMA)


def _img(i, name):
    return json.dumps({"team_id": i, "team_name": name, "create_time": "2025-06-01 00:00:00", "update_time": "2025-06-01 00:00:00"})


def test_state_edge_cases(spark):
    # Made-up change events: delete then reinsert, key change, repeats, shuffled order.
    t0 = dt.datetime(2025, 6, 1)
    rows = [
        (1, "test", "team", "c", t0, None, _img(1, "a")),
        (2, "test", "team", "d", t0, _img(1, "a"), None),
        (3, "test", "team", "c", t0, None, _img(1, "b")),
        (4, "test", "team", "c", t0, None, _img(2, "x")),
        (5, "test", "team", "u", t0, _img(2, "x"), _img(3, "y")),
        (5, "test", "team", "u", t0 + dt.timedelta(seconds=1), _img(2, "x"), _img(3, "y")),
        (6, "test", "team", "u", t0, _img(9, "zz"), _img(9, "zz2")),
        (7, "test", "team", "c", t0, None, _img(3, "dup")),
        (8, "staging", "team", "c", t0, None, _img(4, "no")),
    ]
    df = _events(spark, list(reversed(rows)))
    got = {r.team_id: r.team_name for r in replay.cdc_current_state(df).collect()}
    assert got == {1: "b", 3: "dup", 9: "zz2"}
    audit = {(r.seq, r.problem) for r in replay.changelog_audit(df).collect()}
    assert audit == {(5, "key_changed"), (6, "update_absent"), (7, "insert_present")}
    # Tiny seq buckets put every touch in its own bucket; the result must not change.
    assert {(r.seq, r.problem) for r in replay.changelog_audit(df, seq_bucket=1).collect()} == audit


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_audit_matches_sequential_replay(spark, data_root, which):
    folder = f"{data_root}/{which}"
    evs = helpers.team_events(helpers.rows(f"{folder}/db_changes.parquet"))
    present = set()
    want = set()
    for e in evs:
        b, a = helpers.image(e["before"]) or {}, helpers.image(e["after"]) or {}
        bk, ak = b.get("team_id"), a.get("team_id")
        if e["op"] in ("r", "c"):
            if ak is not None and ak in present:
                want.add((e["seq"], "insert_present"))
            if ak is not None:
                present.add(ak)
        elif e["op"] == "u":
            if bk is None or bk not in present:
                want.add((e["seq"], "update_absent"))
            if bk is not None and ak is not None and bk != ak:
                want.add((e["seq"], "key_changed"))
            present.discard(bk)
            if ak is not None:
                present.add(ak)
        elif e["op"] == "d":
            if bk is None or bk not in present:
                want.add((e["seq"], "delete_absent"))
            present.discard(bk)
    got = {(r.seq, r.problem) for r in jobs.changelog_audit(spark, folder).collect()}
    assert got == want
    events = spark.read.parquet(f"{folder}/db_changes.parquet")
    assert {(r.seq, r.problem) for r in replay.changelog_audit(events, seq_bucket=7).collect()} == want


def test_changelog_rows_order(spark, odd):
    evs = helpers.team_events(helpers.rows(f"{odd}/db_changes.parquet"))
    want = []
    for e in evs:
        b, a = helpers.image(e["before"]) or {}, helpers.image(e["after"]) or {}
        if e["op"] in ("r", "c"):
            want.append((e["seq"], "+I", a.get("team_id"), a.get("team_name")))
        elif e["op"] == "u":
            want += [(e["seq"], "-U", b.get("team_id"), b.get("team_name")), (e["seq"], "+U", a.get("team_id"), a.get("team_name"))]
        elif e["op"] == "d":
            want.append((e["seq"], "-D", b.get("team_id"), b.get("team_name")))
    got = jobs.cdc_table_changelog(spark, odd).collect()
    assert sorted((r.seq, r.op, r.team_id, r.team_name) for r in got) == sorted(want)


def test_changelog_topic_current_state(spark, odd):
    frames = helpers.rows(f"{odd}/changelog_messages.parquet")
    state = {}
    for f in sorted(frames, key=lambda f: (f["partition"], f["offset"])):
        if f["value"] is None:
            continue
        try:
            msg = json.loads(f["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(msg, dict):
            continue
        data = msg.get("data") or {}
        op = msg.get("op")
        if op == "-D":
            state.pop(data.get("team_id"), None)
        elif op != "-U":
            state[data.get("team_id")] = data
    want = {k: (v.get("team_name"), v.get("create_time"), v.get("update_time")) for k, v in state.items()}
    got = {r.team_id: (r.team_name, r.create_time, r.update_time) for r in jobs.changelog_current_state(spark, odd).collect()}
    assert got == want


def test_labels_and_retract_flags(spark, odd):
    label = {r.offset: r for r in jobs.changelog_label(spark, odd).collect() if r.partition == 0}
    for r in label.values():
        expect = "UPDATE" if r.op_code in ("-U", "+U") else "DELETE" if r.op_code == "-D" else "INSERT"
        assert r.op == expect
    for r in jobs.retract_stream(spark, odd).collect():
        assert r.is_add == (r.op not in ("-U", "-D"))


def test_dedup_keeps_first_delivery(spark, odd):
    rows = helpers.rows(f"{odd}/db_changes.parquet")
    first = {}
    for c in rows:
        key = (c["captured_at"], c["op"] is not None, c["op"] or "", c["before"] is not None, c["before"] or "", c["after"] is not None, c["after"] or "")
        if c["seq"] not in first or key < first[c["seq"]][0]:
            first[c["seq"]] = (key, c)
    got = {r.seq: r for r in jobs.changelog_dedup(spark, odd).collect()}
    assert set(got) == set(first)
    for s, (_, c) in first.items():
        assert got[s].captured_at == c["captured_at"].replace(tzinfo=None)
        assert (got[s].op, got[s].before, got[s].after) == (c["op"], c["before"], c["after"])


def test_capture_filter_exact_names(spark):
    t0 = dt.datetime(2025, 6, 1)
    df = _events(spark, [
        (1, "test", "team", "c", t0, None, "{}"),
        (2, "TEST", "team", "c", t0, None, "{}"),
        (3, "test", "orders", "c", t0, None, "{}"),
        (4, "staging", "team", "c", t0, None, "{}"),
        (5, "test", "audit_log", "c", t0, None, "{}"),
    ])
    assert sorted(r.seq for r in changes.cdc_capture_filter(df).collect()) == [1, 3]


def test_orders_mirror_matches_replay(spark, odd):
    evs = helpers.team_events(helpers.rows(f"{odd}/db_changes.parquet"), "test", "orders")
    state = helpers.replay(evs, key="id")
    want = {k for k, v in state.items() if v.get("create_time") and helpers.parse_time(v["create_time"])}
    got = jobs.cdc_orders_to_mirror(spark, odd).collect()
    assert {r.id for r in got} == want
    for r in got:
        assert r.dt == r.create_time.strftime("%Y-%m-%d") and r.m == r.create_time.strftime("%M")


@pytest.mark.parametrize("which", ["odd", "small"])
def test_status_transitions_match_python(spark, which, request):
    folder = request.getfixturevalue(which)
    evs = helpers.team_events(helpers.rows(f"{folder}/db_changes.parquet"), "test", "orders")
    want = {}
    for e in evs:
        if e["op"] != "u" or e["before"] is None or e["after"] is None:
            continue
        b, a = json.loads(e["before"]), json.loads(e["after"])
        w = want.setdefault((b.get("status"), a.get("status")), [0, set()])
        w[0] += 1
        if a.get("id") is not None:
            w[1].add(a["id"])
    got = {(r.from_status, r.to_status): (r.transitions, r.orders) for r in jobs.order_status_transitions(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
