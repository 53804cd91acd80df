"""Decoding order messages: hand-made edge rows and whole tables against plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import helpers
from tidepool import jobs
from tidepool.plans import history
from tidepool.sources import changelog_topic, orders, topics
from tidepool.schemas import FRAME_SCHEMA


def frame_rows(spark, topic, values):
    rows = [(None, None if v is None else v.encode("utf-8"), topic, 0, i, dt.datetime(2025, 6, 1, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_csv_edge_cases(spark):
    # Made-up order lines covering quoting, field counts and bad values.
    values = [
        '1,C1,2,u1,paid,3.5,555,2025-06-01 00:00:01,"1 Road, Unit 2",app',
        '2,C1,2,u1,paid,3.5,555,2025-06-01 00:00:01.250,"say ""hi""",web',
        '3,C1,2,u1,paid,3.5,555,2025-06-01 00:00:01,addr',
        '4,C1,2,u1,paid,3.5,555,2025-06-01 00:00:01,addr,app,extra',
        '5,C1,2,u1,paid,"12,50",555,2025-06-01 00:00:01,addr,app',
        '6,C1,two,u1,paid,1,555,2025-06-01 00:00:01,addr,app',
        '7,C1,2,u1,paid,1,555,2025-02-30 00:00:01,addr,app',
        None,
        ',C1,,,,,,,Straße 東京, APP',
        '9,C1,2,u1,paid,1,555,2025-06-01 00:00:01,addr,',
    ]
    decoded = orders.decode_csv_orders(frame_rows(spark, "order_csv", values))
    got = {r.offset: r for r in decoded.collect()}
    assert got[0].reject is None and got[0].addr == "1 Road, Unit 2"
    assert got[1].reject is None and got[1].addr == 'say "hi"'
    assert got[1].create_time == dt.datetime(2025, 6, 1, 0, 0, 1, 250000)
    assert got[2].reject == "field count"
    assert got[3].reject == "field count"
    assert got[4].reject == "bad amount"
    assert got[5].reject == "bad order_num"
    assert got[6].reject == "bad create_time"
    assert got[7].reject == "null value"
    assert got[8].reject is None and got[8].id is None and got[8].order_flag == " APP"
    assert got[8].addr == "Straße 東京"
    assert got[9].reject is None and got[9].order_flag is None


def test_quoted_keeps_text(spark):
    # Made-up quoted lines: empty parts stay empty, inner quotes stay as sent.
    values = [
        '"1","C1","2","u1","","3.5","555","2025-06-01 00:00:01","a "b" c","web"',
        '"1","C1","2","u1","paid","x","555","2025-06-01 00:00:01","a","web"',
        '"1","C1","2","u1","paid","3.5","555","2025-06-01 00:00:01","a"',
        '"',
    ]
    got = {r.offset: r for r in orders.decode_quoted_orders(frame_rows(spark, "order_quoted", values)).collect()}
    assert got[0].reject is None and got[0].status == "" and got[0].addr == 'a "b" c'
    assert got[1].reject == "bad amount"
    assert got[2].reject == "field count"
    assert got[3].reject == "field count"


def test_json_edge_cases(spark):
    # Made-up JSON order messages.
    values = [
        '{"id":1,"order_flag":"app","create_time":"2025-06-01 00:00:01","extra":[1]}',
        '{"id":"1"}',
        '{"id":1.5}',
        '{"id":2,"order_flag":"web"',
        '[{"id":3}]',
        '{"order_flag":null}',
        '{"id":4,"create_time":"yesterday"}',
    ]
    got = {r.offset: r for r in orders.decode_json_orders(frame_rows(spark, "order_json", values)).collect()}
    assert got[0].reject is None and got[0].id == 1 and got[0].order_flag == "app"
    assert [got[i].reject for i in (1, 2, 3, 4)] == ["malformed json"] * 4
    assert got[5].reject is None and got[5].id is None
    assert got[6].reject == "bad create_time"


# Made-up texts that lenient parsers take for JSON.
NOT_JSON = ["{'id':11}", '{"id":NaN}', '{"id":5,"amount":NaN}', '{"id":6,"order_flag":\'web\'}', "{id:7}", '{"id":+Infinity}']


def test_text_that_is_not_strict_json_is_rejected_by_every_decoder(spark):
    frames = frame_rows(spark, "order_json", NOT_JSON)
    assert {r.reject for r in orders.decode_json_orders(frames).collect()} == {"malformed json"}
    assert {r.reject for r in orders.decode_json_orders(frames, schema="id bigint").collect()} == {"malformed json"}
    assert orders.ingest_rejects(frames).count() == len(NOT_JSON)
    assert {r.rejected for r in orders.topic_ingest_quality(frames).collect()} == {len(NOT_JSON)}
    teams = [f'{{"data":{{"team_id":1,"create_time":"2025-06-01 00:00:00"}},"op":"+I","more":{text}}}' for text in NOT_JSON]
    assert changelog_topic.changelog_flatten(frame_rows(spark, "team_changelog", teams)).isEmpty()
    assert {r.reject for r in history.decode_history_rows(frame_rows(spark, "team_changelog", teams)).collect()} == {"malformed json"}


def test_amounts_are_decimal_numbers(spark):
    # Made-up amounts: the first four are numbers, the others are what a cast to double also takes.
    amounts = ["12", "-1.5", ".5", "1e3", "12d", "0x1p3", "NaN", "Infinity", "3f"]
    lines = [f"1,C1,2,u1,paid,{amount},555,2025-06-01 00:00:01,a,web" for amount in amounts]
    quoted = ['"' + line.replace(",", '","') + '"' for line in lines]
    for decode, topic, values in ((orders.decode_csv_orders, "order_csv", lines), (orders.decode_quoted_orders, "order_quoted", quoted)):
        got = {r.offset: r for r in decode(frame_rows(spark, topic, values)).collect()}
        assert [got[i].amount for i in range(4)] == [12.0, -1.5, 0.5, 1000.0]
        assert [got[i].reject for i in range(9)] == [None] * 4 + ["bad amount"] * 5


@pytest.mark.parametrize("which", ["odd", "small"])
def test_csv_topic_matches_csv_module(spark, which, request):
    folder = request.getfixturevalue(which)
    path = f"{folder}/order_messages.parquet"
    want, rejects = helpers.csv_orders(helpers.rows(path))
    decoded = orders.decode_csv_orders(topics.read_frames(spark, path)).collect()
    got = {(r.partition, r.offset): r for r in decoded if r.reject is None}
    got_rejects = {(r.partition, r.offset) for r in decoded if r.reject is not None}
    assert got_rejects == rejects
    assert set(got) == set(want)
    for pos, w in want.items():
        g = got[pos].asDict()
        for k in helpers.ORDER:
            assert g[k] == w[k], (pos, k, g[k], w[k])


@pytest.mark.parametrize("which", ["odd", "small"])
def test_quoted_and_json_topics_match_python(spark, which, request):
    folder = request.getfixturevalue(which)
    path = f"{folder}/order_messages.parquet"
    frames = helpers.rows(path)
    sframes = topics.read_frames(spark, path)
    for decode, ref in ((orders.decode_quoted_orders, helpers.quoted_orders), (orders.decode_json_orders, helpers.json_orders)):
        want, rejects = ref(frames)
        decoded = decode(sframes).collect()
        got = {(r.partition, r.offset): r.asDict() for r in decoded if r.reject is None}
        assert {(r.partition, r.offset) for r in decoded if r.reject is not None} == rejects
        assert set(got) == set(want)
        for pos, w in want.items():
            for k, v in w.items():
                if k != "timestamp":
                    assert got[pos][k] == v, (pos, k)


def test_ingest_rejects_cover_all_topics(spark, odd):
    path = f"{odd}/order_messages.parquet"
    frames = helpers.rows(path)
    expected = set()
    for topic, ref in (("order_csv", helpers.csv_orders), ("order_quoted", helpers.quoted_orders), ("order_json", helpers.json_orders)):
        expected |= {(topic, p, o) for p, o in ref(frames)[1]}
    got = orders.ingest_rejects(topics.read_frames(spark, path)).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == expected
    assert all(r.reason for r in got)


def test_fail_mode_raises(spark):
    decoded = orders.decode_csv_orders(frame_rows(spark, "order_csv", ["1,2"]))
    with pytest.raises(ValueError):
        orders.split_rejects(decoded, on_error="fail")


def test_ingest_quality_counts(spark, odd):
    from tidepool import jobs

    path = f"{odd}/order_messages.parquet"
    frames = helpers.rows(path)
    rejected = {}
    for topic, ref in (("order_csv", helpers.csv_orders), ("order_quoted", helpers.quoted_orders), ("order_json", helpers.json_orders)):
        rejected[topic] = ref(frames)[1]
    want = {}
    for f in frames:
        if f["topic"] not in rejected:
            continue
        hour = f["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        w = want.setdefault((f["topic"], hour), [0, 0, 0, 0])
        w[0] += 1
        bad = (f["partition"], f["offset"]) in rejected[f["topic"]]
        w[1 if not bad else 2] += 1
        w[3] += f["value"] is None
    got = {(r.topic, r.hour): [r.messages, r.valid, r.rejected, r.null_values] for r in jobs.topic_ingest_quality(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["odd", "small"])
def test_order_reports_match_python(spark, which, request):
    from tidepool import jobs

    folder = request.getfixturevalue(which)
    valid, _ = helpers.csv_orders(helpers.rows(f"{folder}/order_messages.parquet"))
    # Earliest message per id, with the number of valid copies.
    first, copies = {}, {}
    for (p, o), r in valid.items():
        if r["id"] is None:
            continue
        copies[r["id"]] = copies.get(r["id"], 0) + 1
        key = (r["timestamp"], p, o)
        if r["id"] not in first or key < first[r["id"]][0]:
            first[r["id"]] = (key, r)
    got = {r.id: r for r in jobs.order_message_dedup(spark, folder).collect()}
    assert set(got) == set(first)
    for i, (_, r) in first.items():
        assert got[i].copies == copies[i]
        assert (got[i].usercode, got[i].create_time, got[i].addr) == (r["usercode"], r["create_time"], r["addr"])
    # Totals per channel.
    totals = {}
    for r in valid.values():
        t = totals.setdefault(r["order_flag"], [0, None, None])
        t[0] += 1
        if r["order_num"] is not None:
            t[1] = (t[1] or 0) + r["order_num"]
        if r["amount"] is not None:
            t[2] = (t[2] or 0.0) + r["amount"]
    got_totals = {r.order_flag: r for r in jobs.channel_totals(spark, folder).collect()}
    assert set(got_totals) == set(totals)
    for k, (n, q, a) in totals.items():
        assert got_totals[k].orders == n and got_totals[k].quantity == q
        assert (got_totals[k].amount is None) == (a is None)
        if a is not None:
            assert got_totals[k].amount == pytest.approx(a)
    # Arrival lag per event-time minute.
    lag = {}
    for r in valid.values():
        if r["create_time"] is None:
            continue
        m = r["create_time"].replace(second=0, microsecond=0)
        seconds = (r["timestamp"] - r["create_time"]).total_seconds()
        v = lag.setdefault(m, [0, None, 0])
        v[0] += 1
        v[1] = seconds if v[1] is None else max(v[1], seconds)
        v[2] += seconds > 60
    got_lag = {(r.dt, r.h, r.m): (r.rows, r.max_lag_seconds, r.late_rows) for r in jobs.ingest_lag_report(spark, folder).collect()}
    assert set(got_lag) == {(m.strftime("%Y-%m-%d"), m.strftime("%H"), m.strftime("%M")) for m in lag}
    for m, (n, mx, late) in lag.items():
        g = got_lag[(m.strftime("%Y-%m-%d"), m.strftime("%H"), m.strftime("%M"))]
        assert g[0] == n and g[2] == late and g[1] == pytest.approx(mx)


@pytest.mark.parametrize("job, topic", [("topic_csv_ingest", "order_csv"), ("quoted_order_ingest", "order_quoted"), ("topic_json_ingest", "order_json")])
def test_ingest_jobs_keep_their_rejects_or_stop(spark, odd, scratch, job, topic):
    ingest = getattr(jobs, job)
    ingest(spark, odd, rejects_to=f"{scratch}/rejects")
    fields = ["topic", "partition", "offset", "value"]
    kept = spark.read.parquet(f"{scratch}/rejects").select(*fields, "reject").collect()
    want = jobs.ingest_rejects(spark, odd).where(F.col("topic") == topic).select(*fields, "reason").collect()
    assert kept and sorted(map(str, map(tuple, kept))) == sorted(map(str, map(tuple, want)))
    with pytest.raises(ValueError, match=f"reject at {topic}/"):
        ingest(spark, odd, on_error="fail")
