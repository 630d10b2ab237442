"""Written outputs: re-runs, merges in any order and versioned rewrites."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loomcast.operators import maintenance, metrics, records, sales
from loomcast.plans import pipelines, purchase_history, storage
from loomcast.sources.messages import ENVELOPE_SCHEMA, read_log, table_path
from loomcast.sources.tables import read_metric_points, read_purchases

from conftest import data_dir

FOLDER = "sf0.001"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_rerun_is_idempotent(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "order_messages"))
    out = str(tmp_path / "backfill")
    pipelines.write_trend_backfill(log, out)
    first = rows(spark.read.parquet(out + "/trends"))
    pipelines.write_trend_backfill(log, out)
    assert rows(spark.read.parquet(out + "/trends")) == first
    assert len(first) == spark.read.parquet(out + "/recommendation_records").count()


def assert_same_history(got, want):
    got, want = ({r.customer_id: r.asDict() for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    for customer, row in want.items():
        assert got[customer].pop("spend") == pytest.approx(row.pop("spend"))
        assert got[customer] == row


@pytest.mark.parametrize("source", [FOLDER, "odd"])
def test_customer_history_merge_any_order(spark, tmp_path, source):
    log = read_log(spark, table_path(data_dir(source), "order_messages")).persist()
    days = sorted(r[0] for r in log.select(F.to_date("timestamp")).distinct().collect())
    root = str(tmp_path / "history")
    purchase_history.merge_orders(log, days[4], days[-1], root, buckets=8)
    for day in reversed(days[:4]):
        purchase_history.merge_orders_day(log, day, root)
    purchase_history.merge_orders_day(log, days[3], root)  # merging a day again changes nothing
    assert_same_history(purchase_history.customer_history(spark, root), sales.customer_history(records.land_orders(log)))


def test_history_counts_an_order_once_and_rewrites_only_its_customers(spark, tmp_path):
    """Made-up orders: one is delivered on three days, first to another customer."""
    def message(offset, day, order, customer, price):
        body = dict.fromkeys(records.ORDER_FIELDS, "x") | {"order_id": order, "customer_id": customer, "price": price,
                                                           "timestamp": "2025-03-01T10:00:00Z"}
        return (None, json.dumps(body).encode(), "retail-orders", 0, offset, dt.datetime(2025, 3, day, 12), 0)

    log = spark.createDataFrame([
        message(1, 1, "o1", "ann", 5.0), message(2, 2, "o1", "bob", 5.0), message(3, 3, "o1", "bob", 5.0),
        message(4, 2, "o2", "bob", 7.0), message(5, 3, "o3", "cy", 1.0), message(6, 3, "o4", "bob", 2.0)], ENVELOPE_SCHEMA)
    whole = sales.customer_history(records.land_orders(log))
    assert {r.customer_id: r.orders for r in whole.collect()} == {"ann": 1, "bob": 2, "cy": 1}
    for number, order in enumerate(((3, 2, 1), (1, 2, 3), (2, 3, 1, 2))):
        root = str(tmp_path / f"h{number}")
        for day in order:
            purchase_history.merge_orders_day(log, dt.date(2025, 3, day), root, buckets=64)
        assert_same_history(purchase_history.customer_history(spark, root), whole)
    before = storage.live_days(spark, f"{root}/history")
    purchase_history.merge_orders_day(log, dt.date(2025, 3, 1), root)
    after = storage.live_days(spark, f"{root}/history")
    assert before.keys() == after.keys() and sum(before[part] == after[part] for part in after) == 1  # that of cy


def test_catalog_merge_rerun(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "product_messages"))
    root = str(tmp_path / "catalog")
    pipelines.merge_product_versions(log, root)
    once = rows(pipelines.stored_catalog(spark, root))
    pipelines.merge_product_versions(log, root)
    assert rows(pipelines.stored_catalog(spark, root)) == once
    assert rows(records.current_products(records.product_versions(log))) == once


def test_versioned_rewrite_keeps_old_version_readable(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "trend_messages"))
    root = str(tmp_path / "trends")
    first = storage.publish_version(log, root)
    before = log.count()
    pipelines.compact_trend_table(spark, root)
    assert storage.current_version(spark, root) != first
    assert spark.read.parquet(first).count() == before
    compacted = storage.read_current(spark, root)
    assert rows(compacted.select("partition", "offset")) == rows(
        maintenance.trend_compaction(log).select("partition", "offset"))


def test_stored_tables_by_url_and_unfinished_versions(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "trend_messages"))
    root = f"file://{tmp_path}/messages"
    with pytest.raises(FileNotFoundError):
        pipelines.compact_trend_table(spark, root)
    storage.publish_version(log, root)
    (tmp_path / "messages" / "v=2").mkdir()  # a writer that was lost leaves no success marker
    pipelines.compact_trend_table(spark, root)
    assert storage.current_version(spark, root).endswith("/v=3")


def test_expiry_drops_days_unread_and_rewrites_only_the_divided_one(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "order_messages"))
    root = f"file://{tmp_path}/orders"
    storage.store_days(log, root, "timestamp")
    before = storage.live_days(spark, root)
    assert rows(storage.read_days(spark, root).select("partition", "offset")) == rows(log.select("partition", "offset"))
    assert storage.folders_to_free(spark, root) == []
    as_of = dt.datetime(2025, 3, 27, 12, tzinfo=dt.timezone.utc)
    for _ in range(2):
        pipelines.expire_messages(spark, root, "retail-orders", as_of)
        after = storage.live_days(spark, root)
        kept = storage.read_days(spark, root).select("topic", "partition", "offset", "timestamp").distinct()
        assert rows(kept) == rows(maintenance.topic_retention(log, as_of))
    assert min(after) == "2025-03-20" and after["2025-03-20"] != before["2025-03-20"]
    assert all(after[day] == before[day] for day in after if day > "2025-03-20")
    freed = {path.rsplit("=", 1)[1] for path in storage.folders_to_free(spark, root)}
    assert freed == {day for day in before if day <= "2025-03-20"}
    pipelines.expire_messages(spark, root, "retail-orders", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert storage.read_days(spark, root).columns == log.columns and storage.read_days(spark, root).isEmpty()


def test_alert_history_rerun_adds_nothing(spark, tmp_path):
    points = read_metric_points(spark, table_path(data_dir("sf0.01"), "metric_points"))
    episodes = metrics.alert_episodes([(metrics.under_replicated_alert(points), None),
                                       (metrics.registry_absent_alert(points), None)])
    root = str(tmp_path / "alerts")
    horizon = dt.datetime(2030, 1, 1)
    pipelines.append_closed_episodes(spark, episodes, root, horizon)
    n = storage.read_current(spark, root).count()
    pipelines.append_closed_episodes(spark, episodes, root, horizon)
    assert storage.read_current(spark, root).count() == n == episodes.count()


def test_day_replace_for_summaries(spark, tmp_path):
    points = read_metric_points(spark, table_path(data_dir(FOLDER), "metric_points"))
    out = str(tmp_path / "summaries")
    pipelines.write_downsample(points, out)
    pipelines.write_downsample(points, out)
    assert spark.read.parquet(out).count() == metrics.metric_downsample(points).count()


def test_published_records_survive_a_round_trip(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "product_messages"))
    purchases = read_purchases(spark, table_path(data_dir(FOLDER), "purchases"))

    def topic(name):
        return lambda sent: sent.write.mode("append").parquet(str(tmp_path / name))

    def values(name):
        sent = spark.read.parquet(str(tmp_path / name))
        assert sent.columns == ["value"]
        return [r.value for r in sent.collect()]

    for name in ("products", "again"):
        pipelines.publish_products(log, topic(name))
    assert sorted(values("products")) == sorted(values("again"))
    current = {r.id: r for r in records.current_products(records.product_versions(log)).collect()}
    sent = [json.loads(v) for v in values("products")]
    assert len(sent) == len(current)
    for product in sent:
        assert list(product) == ["id", "name", "category", "price", "color"]
        assert all(current[product["id"]][field] == value for field, value in product.items())

    pipelines.publish_orders(purchases, log, topic("orders"), str(tmp_path / "rejects"))
    orders = [json.loads(v) for v in values("orders")]
    rejected = storage.read_existing(spark, str(tmp_path / "rejects")).collect()
    assert orders and rejected and all(r.reasons for r in rejected)
    assert all(list(o)[:5] == ["order_id", "product_id", "product_name", "category", "price"] for o in orders)
    assert len(orders) + len(rejected) == purchases.distinct().count()
