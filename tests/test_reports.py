"""More jobs against plain-Python versions over the odd and smallest tables."""

import csv
import datetime as dt
import json

import pytest

from tests import helpers
from tidepool import jobs


def _text_orders(frames):
    out = {}
    for f in frames:
        if f["topic"] != "order_csv" or f["value"] is None:
            continue
        fields = next(csv.reader([f["value"].decode("utf-8")]))
        if len(fields) == 10:
            out[(f["partition"], f["offset"])] = [x if x != "" else None for x in fields]
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_wide_order_and_unmatched(spark, which, request):
    folder = request.getfixturevalue(which)
    text = _text_orders(helpers.rows(f"{folder}/order_messages.parquet"))
    users = {}
    for u in helpers.rows(f"{folder}/users.parquet"):
        key = (u["updated_at"], u["user_name"] is not None, u["user_name"] or "",
               u["phone"] is not None, u["phone"] or "", u["email"] is not None, u["email"] or "",
               u["grade"] is not None, u["grade"] or "")
        if u["user_id"] not in users or key > users[u["user_id"]][0]:
            users[u["user_id"]] = (key, u)
    goods = {c["commodity_id"]: c for c in helpers.rows(f"{folder}/commodities.parquet")}
    got = {(r.partition, r.offset): r for r in jobs.order_wide_enrich(spark, folder).collect()}
    assert set(got) == set(text)
    for pos, fields in text.items():
        g = got[pos]
        assert [g.id, g.usercode, g.order_flag] == [fields[0], fields[3], fields[9]]
        u = users.get(fields[3], (None, None))[1]
        assert g.user_id == (u["user_id"] if u else None)
        assert g.user_name == (u["user_name"] if u else None)
        c = goods.get(fields[1])
        assert g.commodity_name == (c["commodity_name"] if c else None)
    unmatched = {(r.partition, r.offset): (r.user_missing, r.commodity_missing) for r in jobs.wide_order_unmatched(spark, folder).collect()}
    want = {}
    for pos, fields in text.items():
        um, cm = fields[3] not in users, fields[1] not in goods
        if um or cm:
            want[pos] = (um, cm)
    assert unmatched == want


@pytest.mark.parametrize("which", ["odd", "small"])
def test_hourly_totals(spark, which, request):
    folder = request.getfixturevalue(which)
    valid, _ = helpers.csv_orders(helpers.rows(f"{folder}/order_messages.parquet"))
    want = {}
    for r in valid.values():
        if r["create_time"] is None:
            continue
        h = r["create_time"].replace(minute=0, second=0, microsecond=0)
        w = want.setdefault(h, [0, None, None, set(), set()])
        w[0] += 1
        if r["order_num"] is not None:
            w[1] = (w[1] or 0) + r["order_num"]
        if r["amount"] is not None:
            w[2] = (w[2] or 0.0) + r["amount"]
        if r["status"] is not None:
            w[3].add(r["status"])
        if r["usercode"] is not None:
            w[4].add(r["usercode"])
    got = {r.window_start: r for r in jobs.hourly_order_totals(spark, folder).collect()}
    assert set(got) == set(want)
    for h, (n, q, a, st, us) in want.items():
        g = got[h]
        assert (g.orders, g.quantity, g.statuses, g.users) == (n, q, len(st), len(us))
        assert g.amount == pytest.approx(a) if a is not None else g.amount is None


def test_partition_times_and_readiness(spark, odd):
    valid, _ = helpers.csv_orders(helpers.rows(f"{odd}/order_messages.parquet"))
    rows = [r for r in valid.values() if r["create_time"] is not None]
    minutes = {r["create_time"].replace(second=0, microsecond=0) for r in rows}
    got = {(r.dt, r.h, r.m): r.partition_start for r in jobs.partition_time(spark, odd).collect()}
    assert got == {(m.strftime("%Y-%m-%d"), m.strftime("%H"), m.strftime("%M")): m for m in minutes}
    cut = dt.datetime(2025, 6, 2, 12)
    w = max(r["create_time"] for r in rows if r["timestamp"] <= cut)
    ready = {(r.dt, r.h, r.m) for r in jobs.partitions_ready(spark, odd).collect()}
    assert ready == {(m.strftime("%Y-%m-%d"), m.strftime("%H"), m.strftime("%M")) for m in minutes if w > m}


def test_raw_orders_stamped_with_arrival(spark, odd):
    valid, _ = helpers.quoted_orders(helpers.rows(f"{odd}/order_messages.parquet"))
    got = sorted((r.id, r.create_time, r.dt, r.h, r.m) for r in jobs.raw_orders_to_warehouse(spark, odd).collect())
    want = sorted(
        (r["id"], r["timestamp"], r["timestamp"].strftime("%Y-%m-%d"), r["timestamp"].strftime("%H"), r["timestamp"].strftime("%M"))
        for r in valid.values()
    )
    assert got == want


def test_user_amounts_table(spark, small):
    events = helpers.rows(f"{small}/user_events.parquet")
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    want = sorted(
        ((e["user_id"], e["amount"], e["ts"].strftime("%Y-%m-%d"), e["ts"].strftime("%H"), e["ts"].strftime("%M")) for e in events),
        key=key,
    )
    got = sorted((tuple(r) for r in jobs.user_amounts_to_warehouse(spark, small).collect()), key=key)
    assert got == want


def test_changelog_history_rows(spark, odd):
    want = {}
    for f in helpers.rows(f"{odd}/changelog_messages.parquet"):
        if f["value"] is None:
            continue
        try:
            msg = json.loads(f["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(msg, dict):
            continue
        data = msg.get("data") or {}
        created = helpers.parse_time(data.get("create_time") or "")
        if created is None or created.microsecond:
            continue
        op = msg.get("op")
        label = "UPDATE" if op in ("-U", "+U") else "DELETE" if op == "-D" else "INSERT"
        want[(f["partition"], f["offset"])] = (data.get("team_id"), op, label, created.strftime("%Y%m%d"), created.strftime("%H"), created.strftime("%M"))
    got = {(r.partition, r.offset): (r.team_id, r.op_code, r.op, r.ts_date, r.ts_hour, r.ts_minute) for r in jobs.changelog_to_history(spark, odd).collect()}
    assert got == want


def test_channel_hourly_totals(spark, odd):
    valid, _ = helpers.csv_orders(helpers.rows(f"{odd}/order_messages.parquet"))
    want = {}
    for r in valid.values():
        if r["create_time"] is None:
            continue
        k = (r["order_flag"], r["create_time"].replace(minute=0, second=0, microsecond=0))
        w = want.setdefault(k, [0, None, None])
        w[0] += 1
        if r["order_num"] is not None:
            w[1] = (w[1] or 0) + r["order_num"]
        if r["amount"] is not None:
            w[2] = (w[2] or 0.0) + r["amount"]
    got = {(r.order_flag, r.window_start): r for r in jobs.order_channel_hourly(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (n, q, a) in want.items():
        assert (got[k].orders, got[k].quantity) == (n, q)
        assert got[k].amount == pytest.approx(a) if a is not None else got[k].amount is None
