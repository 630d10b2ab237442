"""More queries against row-by-row versions on the table copy with odd rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from loomcast.operators import records, trends, window_reports
from loomcast.sources.messages import read_log, table_path

from brute import (decode, distinct_messages, floor_ts, lenient_double, lenient_text, load, parse_iso,
                   product_versions)
from conftest import data_dir

UTC = dt.timezone.utc


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts is not None else None


def accepted(folder):
    out = []
    for r in distinct_messages(load(table_path(data_dir(folder), "order_messages"))):
        problem, doc = decode(r["value"])
        if problem or any(f not in doc for f in ("timestamp", "category", "price")):
            continue
        text = lenient_text(doc["timestamp"])
        out.append(dict(r, category=lenient_text(doc["category"]), price=lenient_double(doc["price"]),
                        order_timestamp=text, event_ts=parse_iso(text)))
    return out


@pytest.mark.parametrize("table,field", [("order_messages", "order_id"), ("product_messages", "id")])
def test_audit(spark, table, field):
    path = table_path(data_dir("odd"), table)
    want = {}
    for r in distinct_messages(load(path)):
        problem, doc = decode(r["value"])
        if problem in ("not_utf8", "not_json"):
            out = ("decode_error", None)
        elif problem in ("null_value", "not_object"):
            out = ("skipped", None)
        elif field not in doc:
            out = ("error", "unknown")
        else:
            out = ("success", doc[field] if isinstance(doc[field], str) else None)
        want[(r["partition"], r["offset"])] = out
    got = {(r["source_partition"], r["source_offset"]): (r["status"], r["record_id"])
           for r in records.distinct_outcomes(records.audit(read_log(spark, path), field)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_event_time_per_message_watermark(spark, folder):
    rows = sorted((m for m in accepted(folder) if m["event_ts"] is not None),
                  key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    seen = None
    want = defaultdict(lambda: [None, 0])
    for m in rows:
        start = floor_ts(m["event_ts"], 600)
        end = start + dt.timedelta(minutes=10)
        w = want[(start, m["category"])]
        if seen is not None and end <= seen - dt.timedelta(seconds=5):
            w[1] += 1
        else:
            w[0] = (w[0] or 0.0) + m["price"]
        seen = m["event_ts"] if seen is None else max(seen, m["event_ts"])
    log = read_log(spark, table_path(data_dir(folder), "order_messages"))
    got = {(utc(r["window_start"]), r["category"]): (r["total_sales"], r["dropped"])
           for r in window_reports.trend_event_time(trends.accepted_orders(log)).collect()}
    assert set(got) == set(want)
    for k, (total, dropped) in want.items():
        assert got[k][1] == dropped
        assert (got[k][0] is None and total is None) or math.isclose(got[k][0], total, rel_tol=1e-9)


def test_first_arrival_lateness_and_counts(spark):
    msgs = accepted("odd")
    log = read_log(spark, table_path(data_dir("odd"), "order_messages"))
    acc = trends.accepted_orders(log).cache()
    groups = defaultdict(list)
    for m in msgs:
        groups[(floor_ts(m["timestamp"], 600), m["category"])].append(m)
    got = {(utc(r["window_start"]), r["category"]): r for r in trends.first_arrival_per_window(acc).collect()}
    counts = {(utc(r["window_start"]), r["category"]): r for r in trends.category_order_counts(acc).collect()}
    assert set(got) == set(groups) == set(counts)
    for k, ms in groups.items():
        first = min(ms, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        times = [m["event_ts"] for m in ms if m["event_ts"] is not None]
        expect = None if first["event_ts"] is None else all(first["event_ts"] <= t for t in times)
        assert (got[k]["first_order_timestamp"], utc(got[k]["first_arrival"]), got[k]["earliest_is_first"]) == \
            (first["order_timestamp"], first["timestamp"], expect)
        prices = [m["price"] for m in ms]
        c = counts[k]
        assert c["orders"] == len(ms) and c["zero_price"] == sum(1 for p in prices if p == 0.0)
        assert math.isclose(c["avg_price"], sum(prices) / len(prices), rel_tol=1e-9, abs_tol=1e-9)
        assert c["min_price"] == min(prices) and c["max_price"] == max(prices)
    per_window = defaultdict(list)
    for m in msgs:
        per_window[floor_ts(m["timestamp"], 600)].append(m)
    late = {utc(r["window_start"]): r for r in trends.late_order_report(acc).collect()}
    assert set(late) == set(per_window)
    for w, ms in per_window.items():
        readable = [m for m in ms if m["event_ts"] is not None]
        r = late[w]
        assert r["orders"] == len(ms)
        assert r["moved"] == sum(1 for m in readable if floor_ts(m["event_ts"], 600) < w)
        assert r["ahead"] == sum(1 for m in readable if floor_ts(m["event_ts"], 600) > w)
        assert r["unreadable"] == len(ms) - len(readable)
        delays = [(m["timestamp"] - m["event_ts"]).total_seconds() for m in readable]
        assert (r["max_delay_seconds"] is None and not delays) or math.isclose(r["max_delay_seconds"], max(delays))


def test_current_products(spark):
    path = table_path(data_dir("odd"), "product_messages")
    versions = product_versions(load(path))
    by_id = defaultdict(list)
    for v in versions:
        by_id[v["id"]].append(v)
    got = {r["id"]: r for r in records.current_products(
        records.product_versions(read_log(spark, path))).collect()}
    assert set(got) == set(by_id)
    for pid, vs in by_id.items():
        last = max(vs, key=lambda v: (v["arrival_ts"], v["source_partition"], v["source_offset"]))
        r = got[pid]
        assert (r["name"], r["category"], r["price"], r["color"]) == \
            (last["name"], last["category"], last["price"], last["color"])
        assert utc(r["updated_at"]) == last["arrival_ts"]
        assert utc(r["first_seen"]) == min(v["arrival_ts"] for v in vs) and r["versions"] == len(vs)
