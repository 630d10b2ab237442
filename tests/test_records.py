"""Landing, validation and catalogue lookups against row-by-row versions."""

import datetime as dt
import math

import pytest

from loomcast.operators import catalog, records
from loomcast.sources.messages import read_log, table_path

from brute import (ORDER_FIELDS, PRODUCT_FIELDS, land_orders, load, product_versions, rejects,
                   version_in_force)
from conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_landing_matches_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "order_messages")
    got = {r["order_id"]: r.asDict() for r in records.land_orders(read_log(spark, path)).collect()}
    want = land_orders(load(path))
    assert set(got) == set(want)
    for oid, w in want.items():
        g = got[oid]
        for f in ORDER_FIELDS + ["event_ts", "arrival_ts", "source_partition", "source_offset", "deliveries"]:
            if f == "price":
                assert close(g[f], w[f])
            elif f in ("event_ts", "arrival_ts"):
                gv = g[f].replace(tzinfo=w[f].tzinfo) if g[f] is not None and w[f] is not None else g[f]
                assert gv == w[f], (oid, f)
            else:
                assert g[f] == w[f], (oid, f)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table,fields,op", [
    ("order_messages", ORDER_FIELDS, records.order_rejects),
    ("product_messages", PRODUCT_FIELDS, records.product_rejects),
])
def test_rejects_list_every_reason(spark, folder, table, fields, op):
    path = table_path(data_dir(folder), table)
    got = {(r["source_partition"], r["source_offset"]): r["reasons"] for r in op(read_log(spark, path)).collect()}
    assert got == rejects(load(path), fields)


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_with_catalog_uses_version_in_force(spark, folder):
    base = data_dir(folder)
    olog = read_log(spark, table_path(base, "order_messages"))
    plog = read_log(spark, table_path(base, "product_messages"))
    got = {r["order_id"]: r.asDict() for r in
           catalog.orders_with_catalog(records.land_orders(olog), records.product_versions(plog)).collect()}
    orders = land_orders(load(table_path(base, "order_messages")))
    versions = product_versions(load(table_path(base, "product_messages")))
    assert set(got) == set(orders)
    for oid, o in orders.items():
        v = version_in_force(versions, o["product_id"], o["arrival_ts"])
        g = got[oid]
        assert g["matched"] == (v is not None), oid
        if v is not None:
            assert g["catalog_name"] == v["name"] and close(g["catalog_price"], v["price"])
            assert g["catalog_color"] == v["color"] and g["catalog_category"] == v["category"]


def test_as_of_lookup_edges(spark):
    # Made-up versions: two at the same instant (the later offset wins), one
    # hours later (carried across time buckets), and rows without a key or an
    # instant, which match nothing.
    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)
    versions = spark.createDataFrame(
        [(0, 1, "p1", "first", "Tops", 10.0, "red", t0),
         (0, 2, "p1", "second", "Tops", 11.0, "red", t0),
         (1, 1, "p1", "third", "Tops", 12.0, "blue", t0 + dt.timedelta(hours=5)),
         (0, 3, "p2", "other", "Shoes", 50.0, "black", t0 + dt.timedelta(days=2))],
        "source_partition int, source_offset long, id string, name string, category string, price double, "
        "color string, arrival_ts timestamp")
    rows = spark.createDataFrame(
        [("a", "p1", t0 - dt.timedelta(seconds=1)),
         ("b", "p1", t0),
         ("c", "p1", t0 + dt.timedelta(hours=4, minutes=59)),
         ("d", "p1", t0 + dt.timedelta(hours=5)),
         ("e", "p1", t0 + dt.timedelta(days=30)),
         ("f", "p2", t0 + dt.timedelta(days=1)),
         ("g", None, t0 + dt.timedelta(days=3)),
         ("h", "p1", None),
         ("i", "p3", t0)],
        "order_id string, product_id string, at timestamp")
    got = {r["order_id"]: (r["matched"], r["catalog_name"])
           for r in catalog.as_of_versions(rows, "product_id", "at", versions).collect()}
    assert got == {"a": (False, None), "b": (True, "second"), "c": (True, "second"),
                   "d": (True, "third"), "e": (True, "third"), "f": (False, None),
                   "g": (False, None), "h": (False, None), "i": (False, None)}
