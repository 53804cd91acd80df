"""The order feed, minute revisions and reports over all topics against sequential versions."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from tests import helpers
from tidepool import jobs
from tidepool.plans import files
from tidepool.plans.feed import OrderFeed
from tidepool.schemas import FRAME_SCHEMA
from tidepool.sources import orders
from tidepool.streaming.revisions import MinuteRevisions

START = dt.datetime(2025, 6, 1)


def all_orders(frames):
    """Valid orders of the three topics, in message order."""
    found = []
    for topic, read in (("order_csv", helpers.csv_orders), ("order_quoted", helpers.quoted_orders)):
        found += [(order["timestamp"], topic, *place, order) for place, order in read(frames)[0].items()]
    valid, _ = helpers.json_orders(frames)
    for frame in frames:
        if frame["topic"] == "order_json" and (place := (frame["partition"], frame["offset"])) in valid:
            order = {name: None for name in helpers.ORDER} | json.loads(frame["value"])
            numbers = order["order_num"], order["amount"]
            if not any(isinstance(n, (str, bool)) for n in numbers) and not isinstance(order["order_num"], float):
                order["create_time"] = valid[place]["create_time"]
                found.append((frame["timestamp"].replace(tzinfo=None), "order_json", *place, order))
    kept = []
    for *place, order in found:
        order = {name: None if order[name] == "" else order[name] for name in helpers.ORDER}
        if order["id"] is not None and order["create_time"] is not None:
            kept.append((*place, order))
    return sorted(kept, key=lambda row: row[:4])


def made_frames():
    """Made-up frames: few ids that are sent again and again, over some hours, and messages that aren't orders."""
    pick, frames = random.Random(9), []
    for n in range(250):
        topic = pick.choice(["order_csv", "order_quoted", "order_json"])
        order = [str(pick.choice([1, 1, 1, 2, 3])), "C1", "2", pick.choice(["u", "é"]), "new", "1.5", "5", "2025-06-01 00:00:01.123456", "a", "web"]
        if topic == "order_csv":
            value = ",".join(order)
        elif topic == "order_quoted":
            value = '"' + '","'.join(order) + '"'
        else:
            value = json.dumps({"id": int(order[0]), "create_time": order[7], "usercode": order[3], "more": 1})
        value = pick.choice([value] * 9 + ["{'id':1}"])
        frames.append((None, value.encode(), topic, 0, n, START + dt.timedelta(minutes=n // 2 * pick.choice([1, 1, 2]))))
    return sorted(frames, key=lambda f: (f[5], f[2], f[3], f[4]))


@pytest.mark.parametrize("cuts", [[250], [1, 90, 91, 250]])
def test_feed_forwards_an_id_once_within_the_hour(spark, scratch, cuts):
    frames, names = made_frames(), ["key", "value", "topic", "partition", "offset", "timestamp"]
    expected, last = {}, {}
    for at, topic, partition, offset, order in all_orders([dict(zip(names, frame)) for frame in frames]):
        if order["id"] not in last or at - last[order["id"]] > dt.timedelta(hours=1):
            last[order["id"]] = at
            expected[topic, partition, offset] = order | {"create_time": "2025-06-01 00:00:01.123"}
    feed = OrderFeed(spark, f"{scratch}/feed")
    for n, (start, stop) in enumerate(zip([0, *cuts], cuts)):
        feed(spark.createDataFrame(frames[start:stop], FRAME_SCHEMA), n)
    feed(spark.createDataFrame(frames, FRAME_SCHEMA), 0)
    sent = feed.messages().collect()
    assert {(r.topic, r.partition, r.offset): json.loads(r.value) for r in sent} == expected and len(sent) == len(expected)
    assert all(r.key == json.loads(r.value)["usercode"] for r in sent)
    newest = max(frame[5] for frame in frames)
    assert all(r.last >= newest - dt.timedelta(hours=1) for r in feed.remembered().collect())


def revisions_in_order(rows):
    """Revisions of sorted (timestamp, partition, offset, create_time, amount) rows, one order at a time."""
    minute, minutes, found, watermark = dt.timedelta(minutes=1), defaultdict(lambda: [0, 0, None]), [], None

    def publish(start, at):
        minutes[start][0] += 1
        found.append((start, *minutes[start], at))

    for at, _, _, created, amount in rows:
        start = created.replace(second=0, microsecond=0)
        own = minutes[start]
        own[1] += 1
        own[2] = own[2] if amount is None else (own[2] or 0) + amount
        if watermark is not None and start + minute <= watermark:
            publish(start, at)
        watermark = max(created, watermark or created)
        for other in [m for m, (revision, _, _) in minutes.items() if not revision and m + minute <= watermark]:
            publish(other, at)
    for other in [m for m, (revision, _, _) in minutes.items() if not revision]:
        publish(other, None)
    return sorted((s, r, n, a and round(a, 6), at) for s, r, n, a, at in found)


@pytest.mark.parametrize("cuts", [[300], [0, 1, 130, 131, 300]])
def test_each_late_order_corrects_its_minute(spark, scratch, cuts):
    pick = random.Random(12)
    # Made-up orders that are up to ten minutes late, some with equal arrival times and some without an amount.
    rows = sorted((START + dt.timedelta(seconds=10 * (n // 3)), n % 2, n, START + dt.timedelta(seconds=10 * (n // 3) - pick.choice([0, 1, 5, 90, 600])), pick.choice([None, 1.5, 2.0])) for n in range(300))
    schema = "timestamp timestamp, partition int, offset long, create_time timestamp, amount double"
    revisions = MinuteRevisions(spark, f"{scratch}/r")
    for n, (start, stop) in enumerate(zip([0, *cuts], cuts)):
        revisions(spark.createDataFrame(rows[start:stop], schema), n)
        if n == 1:
            write, files.write_json = files.write_json, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
            try:
                with pytest.raises(RuntimeError):
                    revisions(spark.createDataFrame(rows[stop:cuts[2]], schema), 2)
            finally:
                files.write_json = write
    revisions(spark.createDataFrame(rows, schema), 0)
    found = [(r.window_start, r.revision, r.orders, r.amount and round(r.amount, 6), r.published_at) for r in revisions.revisions(ended=True).collect()]
    assert sorted(found) == revisions_in_order(rows)


def test_orders_of_all_topics_are_held_once(spark, odd):
    expected, copies = {}, defaultdict(int)
    for _, topic, _, _, order in all_orders(helpers.rows(f"{odd}/order_messages.parquet")):
        expected.setdefault(order["id"], order | {"topic": topic})
        copies[order["id"]] += 1
    found = jobs.unified_orders_to_warehouse(spark, odd).collect()
    assert len(found) == len(expected)
    for row in found:
        order = expected[row.id]
        assert {name: row[name] for name in order} == order and row.copies == copies[row.id]
        assert f"{row.dt} {row.h}:{row.m}" == f"{row.create_time:%Y-%m-%d %H:%M}"
    sales = jobs.commodity_sales_daily(spark, odd).collect()
    assert sum(r.orders for r in sales) == len(expected)
    by_day = defaultdict(lambda: defaultdict(list))
    for order in expected.values():
        by_day[f"{order['create_time']:%Y-%m-%d}"][order["commodity_id"]].append(order)
    for row in sales:
        own = by_day[row.dt][row.commodity_id]
        amounts = [o["amount"] for o in own if o["amount"] is not None]
        assert (row.orders, row.buyers) == (len(own), len({o["usercode"] for o in own} - {None}))
        assert row.amount == (pytest.approx(sum(amounts), abs=0.006) if amounts else None)
        higher = [r for r in sales if r.dt == row.dt and r.amount is not None and (row.amount is None or r.amount > row.amount)]
        assert row.sales_rank == 1 + len(higher)


def test_rejects_of_all_topics(spark, odd):
    frames = helpers.rows(f"{odd}/order_messages.parquet")
    valid = {row[1:4] for row in all_orders(frames)}
    decoded = orders.decode_all_orders(jobs.frames(spark, odd)).collect()
    assert {(r.topic, r.partition, r.offset) for r in decoded if r.reject is None} == valid and len(decoded) == len(frames)
