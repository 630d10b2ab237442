"""Message-log reports, publishing and maintenance against direct versions."""

import datetime as dt
import json
import math
import re
import unicodedata
from collections import defaultdict

from loomcast.operators import catalog, delivery, maintenance, records, stored_trends
from loomcast.sources.messages import read_log, table_path
from loomcast.sources.tables import read_purchases

from brute import (decode, distinct_messages, load, parse_iso, product_versions, trend_windows,
                   version_in_force)
from conftest import data_dir

FOLDER = "odd"
UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 3, 31, tzinfo=UTC)


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts is not None else None


def path(name):
    return table_path(data_dir(FOLDER), name)


def test_duplicate_deliveries(spark):
    msgs = defaultdict(list)
    for r in distinct_messages(load(path("order_messages"))):
        problem, doc = decode(r["value"])
        if problem is None and isinstance(doc.get("order_id"), str):
            msgs[doc["order_id"]].append(r)
    want = {oid: (len(rs), len({r["value"] for r in rs}), min(r["timestamp"] for r in rs),
                  max(r["timestamp"] for r in rs), len({r["partition"] for r in rs}))
            for oid, rs in msgs.items() if len(rs) >= 2}
    got = {r["order_id"]: (r["deliveries"], r["distinct_bodies"], utc(r["first_arrival"]),
                           utc(r["last_arrival"]), r["partitions"])
           for r in delivery.duplicate_deliveries(read_log(spark, path("order_messages"))).collect()}
    assert got == want


def test_offset_completeness(spark):
    rows = load(path("order_messages")) + load(path("product_messages")) + load(path("trend_messages"))
    per = defaultdict(list)
    for r in rows:
        per[(r["topic"], r["partition"])].append(r)
    want = {}
    for k, rs in per.items():
        by_offset = {r["offset"]: r["timestamp"] for r in rs}
        offs = sorted(by_offset)
        ooo = sum(1 for a, b in zip(offs, offs[1:]) if by_offset[b] < by_offset[a])
        want[k] = (offs[0], offs[-1], len(offs), offs[-1] - offs[0] + 1 - len(offs), len(rs) - len(offs), ooo)
    logs = read_log(spark, path("order_messages")).unionByName(read_log(spark, path("product_messages"))) \
        .unionByName(read_log(spark, path("trend_messages")))
    got = {(r["topic"], r["partition"]): (r["first_offset"], r["last_offset"], r["messages"], r["missing"],
                                          r["copied_rows"], r["out_of_order"])
           for r in delivery.offset_completeness(logs).collect()}
    assert got == want


def test_category_variants(spark):
    def norm(s):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).casefold().strip())
    counts = defaultdict(int)
    for name in ("order_messages", "product_messages"):
        for r in distinct_messages(load(path(name))):
            problem, doc = decode(r["value"])
            if problem is None and isinstance(doc.get("category"), str):
                counts[(r["topic"], doc["category"])] += 1
    forms = defaultdict(set)
    for (topic, cat) in counts:
        forms[(topic, norm(cat))].add(cat)
    want = {(t, c): (norm(c), n, len(forms[(t, norm(c))])) for (t, c), n in counts.items()}
    logs = read_log(spark, path("order_messages")).unionByName(read_log(spark, path("product_messages")))
    got = {(r["topic"], r["category"]): (r["normal_form"], r["messages"], r["variants"])
           for r in delivery.category_variants(logs).collect()}
    assert got == want


def test_publish_formats(spark):
    versions = records.product_versions(read_log(spark, path("product_messages")))
    published = {r["id"]: r["value"] for r in
                 catalog.product_json(records.current_products(versions)).collect()}
    brute = product_versions(load(path("product_messages")))
    latest = {}
    for v in brute:
        k = (v["arrival_ts"], v["source_partition"], v["source_offset"])
        if v["id"] not in latest or k > latest[v["id"]][0]:
            latest[v["id"]] = (k, v)
    assert set(published) == set(latest)
    for pid, (_, v) in latest.items():
        assert published[pid] == json.dumps({f: v[f] for f in ("id", "name", "category", "price", "color")})
    purchases = read_purchases(spark, path("purchases"))
    checked = catalog.purchase_checks(purchases, versions).cache()
    orders = {(r["order_id"], r["timestamp"]): r["value"] for r in catalog.published_orders(checked).collect()}
    rejected = {tuple(r[c] for c in catalog.PURCHASE_COLUMNS): r["reasons"]
                for r in catalog.purchase_rejects(checked).collect()}
    seen = set()
    for p in load(path("purchases")):
        key = tuple(p[c] for c in catalog.PURCHASE_COLUMNS)
        if key in seen:
            continue
        seen.add(key)
        reasons = [f"null:{c}" for c in catalog.PURCHASE_COLUMNS if p[c] is None]
        at = parse_iso(p["timestamp"])
        if p["timestamp"] is not None and at is None:
            reasons.append("bad_timestamp")
        v = version_in_force(brute, p["product_id"], at) if p["product_id"] is not None and at else None
        if p["product_id"] is not None and at is not None and v is None:
            reasons.append("no_product")
        if reasons:
            assert rejected[key] == ",".join(sorted(reasons))
        else:
            body = {"order_id": p["order_id"], "product_id": p["product_id"], "product_name": v["name"],
                    "category": v["category"], "price": v["price"], "timestamp": p["timestamp"],
                    "customer_id": p["customer_id"], "customer_name": p["customer_name"],
                    "customer_state": p["customer_state"]}
            assert orders[(p["order_id"], p["timestamp"])] == json.dumps(body)


def test_stored_trends_and_reconciliation(spark):
    latest, counts = {}, defaultdict(int)
    for r in distinct_messages(load(path("trend_messages"))):
        if r["key"] is None:
            continue
        problem, doc = decode(r["value"])
        if problem or not isinstance(doc.get("category"), str) or not isinstance(doc.get("timestamp"), str):
            continue
        ts = doc.get("total_sales")
        if isinstance(ts, bool) or not isinstance(ts, (int, float)) or not math.isfinite(ts):
            continue
        key = r["key"].decode("utf-8")
        counts[key] += 1
        k = (r["timestamp"], r["partition"], r["offset"])
        if key not in latest or k > latest[key][0]:
            latest[key] = (k, doc)
    log = read_log(spark, path("trend_messages"))
    got = {r["key"]: r for r in stored_trends.stored_trends_latest(log).collect()}
    assert set(got) == set(latest)
    for key, (_, doc) in latest.items():
        g = got[key]
        assert (g["category"], g["timestamp"], g["emissions"]) == (doc["category"], doc["timestamp"], counts[key])
        assert math.isclose(g["total_sales"], doc["total_sales"])
        text = key.rsplit("|", 1)[1] if "|" in key else ""
        want_start = (dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
                      if re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$", text) else None)
        assert utc(g["window_start"]) == want_start


def test_retention_and_compaction(spark):
    rows = distinct_messages(load(path("trend_messages")))
    retained = [r for r in rows if r["timestamp"] >= AS_OF - dt.timedelta(days=90)]
    young = AS_OF - dt.timedelta(days=1)
    newest = {}
    for r in retained:
        if r["timestamp"] <= young and r["key"] is not None:
            k = (r["partition"], r["key"])
            newest[k] = max(newest.get(k, -1), r["offset"])
    want = {(r["partition"], r["offset"]) for r in retained
            if r["timestamp"] > young or r["key"] is None or newest[(r["partition"], r["key"])] == r["offset"]}
    out = maintenance.trend_compaction(read_log(spark, path("trend_messages")))
    got = {(r["partition"], r["offset"]) for r in out.collect()}
    assert got == want
    again = maintenance.trend_compaction(out.withColumn("topic", out["partition"].cast("string")))
    assert {(r["partition"], r["offset"]) for r in again.collect()} == want
    days = {"retail-orders": 7, "retail-products": 30, "retail-trends": 90}
    all_rows = []
    for name in ("order_messages", "product_messages", "trend_messages"):
        all_rows += distinct_messages(load(path(name)))
    want = {(r["topic"], r["partition"], r["offset"]) for r in all_rows
            if r["timestamp"] >= AS_OF - dt.timedelta(days=days[r["topic"]])}
    logs = read_log(spark, path("order_messages")).unionByName(read_log(spark, path("product_messages"))) \
        .unionByName(read_log(spark, path("trend_messages")))
    got = {(r["topic"], r["partition"], r["offset"]) for r in maintenance.topic_retention(logs).collect()}
    assert got == want
