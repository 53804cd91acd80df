"""Plain-Python versions of the jobs, used to check the Spark plans row by row."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

import pyarrow.parquet as pq

ORDER = ["id", "commodity_id", "order_num", "usercode", "status", "amount", "phone_num", "create_time", "addr", "order_flag"]
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_time(s):
    m = _TIME.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se))
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(microseconds=int(frac.ljust(6, "0")))
    return t


def parse_int(s, bits):
    if not _INT.match(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_double(s):
    try:
        return float(s)
    except ValueError:
        return None


def typed_order(fields, empty_is_null):
    """(typed dict, ok) for ten text fields."""
    out = {}
    ok = True
    for name, raw in zip(ORDER, fields):
        if empty_is_null and raw == "":
            raw = None
        if name in ("id", "order_num", "amount", "create_time"):
            if raw is None:
                out[name] = None
                continue
            v = {
                "id": lambda s: parse_int(s, 64),
                "order_num": lambda s: parse_int(s, 32),
                "amount": parse_double,
                "create_time": parse_time,
            }[name](raw)
            if v is None:
                ok = False
            out[name] = v
        else:
            out[name] = raw
    return out, ok


def csv_orders(frames: list[dict], topic="order_csv"):
    """(valid rows keyed by (partition, offset), reject positions) by the csv module."""
    valid, rejects = {}, set()
    for f in frames:
        if f["topic"] != topic:
            continue
        pos = (f["partition"], f["offset"])
        if f["value"] is None:
            rejects.add(pos)
            continue
        fields = next(csv.reader([f["value"].decode("utf-8")]))
        if len(fields) != 10:
            rejects.add(pos)
            continue
        typed, ok = typed_order(fields, True)
        if ok:
            valid[pos] = dict(typed, timestamp=f["timestamp"].replace(tzinfo=None))
        else:
            rejects.add(pos)
    return valid, rejects


def quoted_orders(frames: list[dict], topic="order_quoted"):
    valid, rejects = {}, set()
    for f in frames:
        if f["topic"] != topic:
            continue
        pos = (f["partition"], f["offset"])
        if f["value"] is None:
            rejects.add(pos)
            continue
        text = f["value"].decode("utf-8")
        parts = text[1:-1].split('","')
        if len(parts) != 10:
            rejects.add(pos)
            continue
        typed, ok = typed_order(parts, False)
        if ok and all(typed[k] is not None for k in ("id", "order_num", "amount", "create_time")):
            valid[pos] = dict(typed, timestamp=f["timestamp"].replace(tzinfo=None))
        else:
            rejects.add(pos)
    return valid, rejects


def json_orders(frames: list[dict], topic="order_json"):
    valid, rejects = {}, set()
    for f in frames:
        if f["topic"] != topic:
            continue
        pos = (f["partition"], f["offset"])
        if f["value"] is None:
            rejects.add(pos)
            continue
        try:
            obj = json.loads(f["value"].decode("utf-8"))
        except ValueError:
            rejects.add(pos)
            continue
        if not isinstance(obj, dict):
            rejects.add(pos)
            continue
        i = obj.get("id")
        if i is not None and (isinstance(i, bool) or not isinstance(i, int) or not -(2**63) <= i < 2**63):
            rejects.add(pos)
            continue
        flag = obj.get("order_flag")
        if flag is not None and not isinstance(flag, str):
            flag = json.dumps(flag)
        ct = obj.get("create_time")
        t = None
        if ct is not None:
            t = parse_time(ct) if isinstance(ct, str) else None
            if t is None:
                rejects.add(pos)
                continue
        valid[pos] = {"id": i, "order_flag": flag, "create_time": t}
    return valid, rejects


def team_events(changes: list[dict], db="test", table="team"):
    """De-duplicated events of one table, in seq order."""
    first = {}
    for c in changes:
        if c["source_db"] != db or c["source_table"] != table:
            continue
        cur = first.get(c["seq"])
        if cur is None or c["captured_at"] < cur["captured_at"]:
            first[c["seq"]] = c
    return [first[s] for s in sorted(first)]


def image(text, key="team_id"):
    if text is None:
        return None
    return json.loads(text)


def replay(events, key="team_id"):
    """Apply events in order to a dict key -> image."""
    state = {}

    def store(img):
        if img is not None and img.get(key) is not None:
            state[img[key]] = img

    def remove(img):
        if img is not None:
            state.pop(img.get(key), None)

    for e in events:
        b, a = image(e["before"]), image(e["after"])
        if e["op"] in ("r", "c"):
            store(a)
        elif e["op"] == "u":
            remove(b)
            store(a)
        elif e["op"] == "d":
            remove(b)
    return state
