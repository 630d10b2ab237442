"""Stock levels, price changes, message fields and shop baskets against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from loomcast.operators import baskets, inventory, message_schema, price_changes
from loomcast.plans import jobs

from conftest import data_dir

UTC = dt.timezone.utc


def utc(t):
    return None if t is None else t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC)


def brute_inventory(movements, orders):
    events = defaultdict(lambda: defaultdict(list))
    for m in {m["movement_id"]: m for m in movements}.values():
        if m["product_id"] is not None and m["kind"] in ("receipt", "count"):
            events[m["product_id"]][utc(m["ts"])].append((m["kind"], m["movement_id"], m["quantity"]))
    for product, ts in orders:
        events[product][utc(ts)].append(("order", 0, 1))
    out = {}
    for product, times in events.items():
        level, lowest, oversold, received, sold = 0, None, None, 0, 0
        for ts in sorted(times):
            counts = [x[1:] for x in times[ts] if x[0] == "count"]
            level = max(counts)[1] if counts else level
            got, took = (sum(x[2] for x in times[ts] if x[0] == kind) for kind in ("receipt", "order"))
            level, received, sold = level + got - took, received + got, sold + took
            lowest = level if lowest is None else min(lowest, level)
            oversold = ts if oversold is None and level < 0 else oversold
        out[product] = (level, lowest, oversold, received, sold)
    return out


def levels(df):
    return {r.product_id: (r.on_hand, r.lowest, utc(r.oversold_at), r.received, r.sold) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inventory_equals_a_walk_over_all_events(spark, folder):
    base = data_dir(folder)
    orders = [(r.product_id, r.arrival_ts) for r in jobs.landed_orders(spark, base).select("product_id", "arrival_ts").collect()]
    found = jobs.stock_of_products(spark, base)
    assert found.columns == ["product_id", "on_hand", "lowest", "oversold_at", "received", "sold"]
    assert levels(found) == brute_inventory(brute.load(f"{base}/stock_movements.parquet"), orders)


def test_stocktakes_and_ties_over_many_days_of_one_product(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    at = lambda i: start + dt.timedelta(hours=7 * (i // 3))
    moves = [{"movement_id": i, "product_id": "p" if i % 5 else "q", "ts": at(i), "quantity": (i * 37) % 11 - 2,
              "kind": "count" if i % 13 == 0 or i % 13 == 1 else "other" if i % 17 == 0 else "receipt"} for i in range(300)]
    orders = [("p", at(i)) for i in range(0, 290, 2)] + [("only ordered", start)]
    schema = "movement_id long, product_id string, ts timestamp, kind string, quantity long"
    rows = [tuple(m[c] for c in ("movement_id", "product_id", "ts", "kind", "quantity")) for m in moves]
    found = inventory.product_inventory(spark.createDataFrame(rows + rows[:9], schema),
                                        spark.createDataFrame(orders, "product_id string, arrival_ts timestamp"))
    assert levels(found) == brute_inventory(moves, orders)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_changes_equal_counting_orders_one_by_one(spark, folder):
    base = data_dir(folder)
    versions, sold, last = defaultdict(list), defaultdict(list), None
    for r in jobs.landed_product_versions(spark, base).collect():
        versions[r.id].append((utc(r.arrival_ts), r.source_partition, r.source_offset, r.price))
    for r in jobs.landed_orders(spark, base).collect():
        sold[r.product_id].append(utc(r.arrival_ts))
        last = max(last or utc(r.arrival_ts), utc(r.arrival_ts))
    want = {}
    for product, own in versions.items():
        own.sort()
        starts = [v for i, v in enumerate(own) if i == 0 or own[i - 1][3] != v[3]]
        count = lambda i: sum(starts[i][0] <= t and (i + 1 == len(starts) or t < starts[i + 1][0]) for t in sold[product])
        days = lambda i: ((starts[i + 1][0] if i + 1 < len(starts) else last) - starts[i][0]) / dt.timedelta(1)
        rate = lambda i: count(i) / days(i) if days(i) > 0 else None
        for i in range(1, len(starts)):
            want[starts[i][1:3]] = (product, starts[i][0], starts[i - 1][3], starts[i][3], count(i - 1), count(i), rate(i - 1), rate(i))
    found = {(r[0], r[1]): (r[2], utc(r[3]), *r[4:]) for r in jobs.price_changes_and_sales(spark, base).collect()}
    assert len(want) > 10 and found.keys() == want.keys()
    for key, row in want.items():
        assert found[key][:6] == row[:6]
        assert found[key][6:] == tuple(x if x is None else pytest.approx(x, rel=1e-9) for x in row[6:])


def json_type(value):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    return kinds[type(value)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_fields_equal_reading_every_body(spark, folder):
    base = data_dir(folder)
    used, seen = Counter(), defaultdict(list)
    for name in ("order_messages", "product_messages", "trend_messages"):
        for m in brute.distinct_messages(brute.load(f"{base}/{name}.parquet")):
            problem, doc = brute.decode(m["value"])
            if problem is None:
                used[m["topic"]] += 1
                found = {f: json_type(v) for f, v in doc.items()}
                for field in {**{f: "missing" for f in message_schema.DECLARED[m["topic"]]}, **found}.items():
                    seen[m["topic"], *field].append(utc(m["timestamp"]))
    want = {k: (message_schema.DECLARED[k[0]].get(k[1]) == k[2], len(t), len(t) / used[k[0]], min(t), max(t)) for k, t in seen.items()}
    found = {tuple(r[:3]): (*r[3:6], utc(r[6]), utc(r[7])) for r in jobs.fields_in_messages(spark, base).collect()}
    assert found == want


def test_large_baskets_are_paired_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TILE", 3)
    own = {b: {p for p in range(40) if (p * 7 + b) % (b + 2) < 2} for b in range(12)}
    rows = [(b, p) for b, ps in own.items() for p in ps] * 2 + [(3, None)]
    sales = spark.createDataFrame(rows, "basket_id long, product_id long")
    found = {(r.low, r.high): r.baskets for r in baskets.shared_baskets(baskets.basket_products(sales)).collect()}
    want = Counter((a, b) for ps in own.values() for a in ps for b in ps if a < b)
    assert found == dict(want)
    best = baskets.bought_together(sales).where(F.col("product_id") == 1).orderBy("rank").collect()
    partners = sorted((-n, b if a == 1 else a) for (a, b), n in want.items() if 1 in (a, b))[:10]
    assert [(-r.baskets, r.partner_id) for r in best] == partners


def test_price_periods_without_orders(spark):
    versions = spark.createDataFrame([(0, 1, "a", 1.0, dt.datetime(2025, 3, 1)), (0, 2, "a", 2.0, dt.datetime(2025, 3, 2))],
                                     "source_partition int, source_offset long, id string, price double, arrival_ts timestamp")
    none = spark.createDataFrame([], "product_id string, arrival_ts timestamp")
    row, = price_changes.price_change_effect(versions, none).collect()
    assert (row.orders_before, row.orders_after, row.per_day_before, row.per_day_after) == (0, 0, 0.0, None)
