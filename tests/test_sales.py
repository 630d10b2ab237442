"""Sales reports against row-by-row versions over landed orders."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from loomcast.operators import records, sales
from loomcast.sources.messages import read_log, table_path

from brute import land_orders, load
from conftest import data_dir

FOLDER = "odd"


@pytest.fixture(scope="module")
def landed(spark):
    path = table_path(data_dir(FOLDER), "order_messages")
    orders = land_orders(load(path))
    dated = [dict(o, day=o["event_ts"].date()) for o in orders.values() if o["event_ts"] is not None]
    return records.land_orders(read_log(spark, path)).cache(), orders, dated


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_daily_category_sales(landed):
    df, _, dated = landed
    want = defaultdict(lambda: [0, 0.0, set()])
    for o in dated:
        w = want[(o["day"], o["category"])]
        w[0] += 1
        w[1] += o["price"]
        w[2].add(o["customer_id"])
    got = {(r["day"], r["category"]): r for r in sales.daily_category_sales(df).collect()}
    assert set(got) == set(want)
    for k, (n, rev, cust) in want.items():
        r = got[k]
        assert r["orders"] == n and close(r["revenue"], rev) and r["customers"] == len(cust)
        assert close(r["avg_price"], rev / n)


def test_top_products_order_and_ties(landed):
    df, _, dated = landed
    per = defaultdict(lambda: [0, 0.0])
    for o in dated:
        p = per[(o["day"], o["category"], o["product_id"])]
        p[0] += 1
        p[1] += o["price"]
    groups = defaultdict(list)
    for (day, cat, pid), (n, rev) in per.items():
        groups[(day, cat)].append((-n, -rev, pid))
    want = {}
    for k, items in groups.items():
        for rank, (_, _, pid) in enumerate(sorted(items)[:10], start=1):
            want[(k[0], k[1], rank)] = pid
    got = {(r["day"], r["category"], r["rank"]): r["product_id"]
           for r in sales.top_products_per_category(df).collect()}
    assert got == want


def test_repeat_customers(landed):
    df, _, dated = landed
    first = {}
    by_day = defaultdict(set)
    for o in dated:
        by_day[o["day"]].add(o["customer_id"])
        first[o["customer_id"]] = min(first.get(o["customer_id"], o["day"]), o["day"])
    got = {r["day"]: (r["customers"], r["returning"]) for r in sales.repeat_customers(df).collect()}
    want = {d: (len(c), sum(1 for x in c if first[x] < d)) for d, c in by_day.items()}
    assert got == want


def test_rollup_levels(landed):
    df, _, dated = landed
    rows = sales.sales_rollup(df).collect()
    levels = defaultdict(int)
    for r in rows:
        levels[r["level"]] += r["orders"]
    assert levels["all"] == len(dated)
    assert levels["day"] == levels["day_category"] == levels["day_category_state"] == len(dated)
    total = [r for r in rows if r["level"] == "all"][0]
    assert total["customers"] == len({o["customer_id"] for o in dated})
    assert total["day"] is None and total["category"] is None and total["customer_state"] is None


def test_sketches_within_bounds(landed):
    df, _, dated = landed
    groups = defaultdict(list)
    for o in dated:
        groups[(o["day"], o["category"])].append(o)
    est = {(r["day"], r["category"]): r["customers_estimate"]
           for r in sales.approx_distinct_customers(df).collect()}
    assert set(est) == set(groups)
    for k, orders in groups.items():
        exact = len({o["customer_id"] for o in orders})
        if exact <= 100:
            assert est[k] == exact
        else:
            assert abs(est[k] - exact) <= 0.05 * exact
    q = {(r["day"], r["category"]): r for r in sales.approx_price_quantiles(df).collect()}
    for k, orders in groups.items():
        prices = sorted(o["price"] for o in orders)
        n = len(prices)
        assert q[k]["orders"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(prices) if x == q[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_bounds(landed):
    df, _, dated = landed
    per_day = defaultdict(lambda: defaultdict(int))
    for o in dated:
        per_day[o["day"]][o["product_id"]] += 1
    got = {(r["day"], r["product_id"]): (r["orders_estimate"], r["day_orders"])
           for r in sales.heavy_hitter_products(df).collect()}
    for day, counts in per_day.items():
        n = sum(counts.values())
        for pid, c in counts.items():
            if c >= 0.01 * n:
                assert (day, pid) in got
            if c < 0.009 * n:
                assert (day, pid) not in got
            if (day, pid) in got:
                assert abs(got[(day, pid)][0] - c) <= 0.001 * n and got[(day, pid)][1] == n


def test_customer_history(landed):
    df, orders, _ = landed
    want = {}
    for o in orders.values():
        w = want.setdefault(o["customer_id"], {"orders": 0, "spend": 0.0, "states": set(), "latest": None,
                                               "first": o["arrival_ts"], "last": o["arrival_ts"]})
        w["orders"] += 1
        w["spend"] += o["price"]
        w["states"].add(o["customer_state"])
        w["first"] = min(w["first"], o["arrival_ts"])
        w["last"] = max(w["last"], o["arrival_ts"])
        k = (o["arrival_ts"], o["order_id"])
        if w["latest"] is None or k > w["latest"][0]:
            w["latest"] = (k, o["customer_name"], o["customer_state"])
    got = {r["customer_id"]: r for r in sales.customer_history(df).collect()}
    assert set(got) == set(want)
    for c, w in want.items():
        r = got[c]
        assert r["orders"] == w["orders"] and close(r["spend"], w["spend"]) and r["states"] == len(w["states"])
        assert (r["last_name"], r["last_state"]) == w["latest"][1:]
