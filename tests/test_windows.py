"""Windows and watermarks: golden rows, brute-force replays and real streams."""

import datetime as dt
import os

import pytest

from tests import helpers
from tidepool import jobs
from tidepool.operators import windows

GOLDEN_LINES = [
    "1,beer,3,2019-12-12 00:00:01",
    "1,diaper,4,2019-12-12 00:00:02",
    "2,pen,3,2019-12-12 00:00:04",
    "2,rubber,3,2019-12-12 00:00:06",
    "3,rubber,2,2019-12-12 00:00:05",
    "4,beer,1,2019-12-12 00:00:08",
]


def test_word_count_example(spark):
    df = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1)], "word string, frequency bigint")
    from tidepool.operators import aggregate

    assert sorted(tuple(r) for r in aggregate.word_count(df).collect()) == [("Ciao", 1), ("Hello", 2)]


def _batch_drop_oracle(rows, batch_of, ts_of, size_s, delay_s):
    """Brute force: walk batches in order, keeping M(k) for every k."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(batch_of(r), []).append(r)
    maxes = {}
    running = None
    for k in sorted(by_batch):
        m = max(ts_of(r) for r in by_batch[k])
        running = m if running is None else max(running, m)
        maxes[k] = running
    out = {}
    for r in rows:
        k = batch_of(r)
        prior = [v for j, v in maxes.items() if j <= k - 2]
        wm = max(prior) - dt.timedelta(seconds=delay_s) if prior else None
        t = ts_of(r)
        start = dt.datetime.fromtimestamp((int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // size_s) * size_s, dt.timezone.utc).replace(tzinfo=None)
        end = start + dt.timedelta(seconds=size_s)
        late = wm is not None and end <= wm
        o = out.setdefault(start, [0, 0.0, 0, False])
        if late:
            o[2] += 1
        else:
            o[0] += 1
            if r["amount"] is not None:
                o[1] += r["amount"]
                o[3] = True
    return {k: (v[0], v[1] if v[3] else None, v[2]) for k, v in out.items() if v[0] > 0}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_tumble_drop_late_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    valid, _ = helpers.csv_orders(helpers.rows(f"{folder}/order_messages.parquet"))
    rows = [r for r in valid.values() if r["create_time"] is not None]
    epoch = dt.datetime(1970, 1, 1)
    want = _batch_drop_oracle(
        rows, lambda r: int((r["timestamp"] - epoch).total_seconds() // 60), lambda r: r["create_time"], 3600, 3
    )
    got = {r.window_start: (r.orders, r.amount, r.dropped) for r in jobs.tumble_drop_late(spark, folder).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][2] == want[k][2]
        assert (got[k][1] is None) == (want[k][1] is None)
        if want[k][1] is not None:
            assert got[k][1] == pytest.approx(want[k][1])


def _ascending(rows, delay_s=0):
    order = sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    wm = None
    out = []
    for r in order:
        out.append((r, wm))
        wm = r["create_time"] if wm is None else max(wm, r["create_time"])
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_ascending_watermark_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    valid, _ = helpers.csv_orders(helpers.rows(f"{folder}/order_messages.parquet"))
    rows = [dict(r, partition=p, offset=o) for (p, o), r in valid.items() if r["create_time"] is not None]
    want_min, want_late = {}, {}
    for r, wm in _ascending(rows):
        start = r["create_time"].replace(second=0, microsecond=0)
        late_window = wm is not None and start + dt.timedelta(minutes=1) <= wm
        w = want_min.setdefault(start, [0, 0])
        w[1 if late_window else 0] += 1
        p = want_late.setdefault(start, [0, 0])
        p[1] += 1
        if wm is not None and start < wm:
            p[0] += 1
    got = {r.window_start: (r.orders, r.dropped) for r in jobs.ascending_watermark_minute_totals(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want_min.items() if v[0] > 0}
    got_late = {(r.dt, r.h, r.m): (r.late_rows, r.rows) for r in jobs.late_partition_rows(spark, folder).collect()}
    assert got_late == {
        (k.strftime("%Y-%m-%d"), k.strftime("%H"), k.strftime("%M")): tuple(v) for k, v in want_late.items() if v[0] > 0
    }


def test_ascending_watermark_with_a_hot_arrival_second(spark):
    # Made-up arrivals: a third of the rows share one timestamp (a bulk reload).
    import random

    rnd = random.Random(7)
    t0 = dt.datetime(2025, 6, 1, 12)
    rows = []
    for i in range(300):
        arrival = t0 if i % 3 == 0 else t0 + dt.timedelta(seconds=rnd.randint(-500, 500))
        rows.append((arrival, i % 4, i, t0 + dt.timedelta(seconds=rnd.randint(-900, 900))))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, create_time timestamp")
    got = {
        (r.partition, r.offset): r._wm
        for r in windows.ascending_watermark(df, "create_time", "timestamp", ("partition", "offset"), ranges=5).collect()
    }
    wm = None
    for arrival, part, off, ct in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        assert got[(part, off)] == wm
        wm = ct if wm is None else max(wm, ct)
