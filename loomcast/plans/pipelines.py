"""Batch pipelines that write their results: merges, backfills,
summaries, retention, compaction and alert history.

Each function takes its inputs and output locations as arguments and is safe
to re-run: outputs are replaced by day, by version or by key, never appended
twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import catalog, inventory, maintenance, metrics, records, trends
from loomcast.plans import storage


def merge_product_versions(product_log: DataFrame, catalog_root: str) -> None:
    """Merge a batch of product messages into the stored version table and
    publish a new version of it; re-running a batch changes nothing."""
    spark = product_log.sparkSession
    new = records.product_versions(product_log)
    stored = storage.read_current(spark, catalog_root)
    merged = new if stored is None else stored.unionByName(new).distinct()
    storage.publish_version(merged, catalog_root)


def stored_catalog(spark: SparkSession, catalog_root: str) -> DataFrame | None:
    """Current products from the stored versions: newest version per id."""
    versions = storage.read_current(spark, catalog_root)
    return None if versions is None else records.current_products(versions)


def publish_products(product_log: DataFrame, send: Callable[[DataFrame], None]) -> None:
    """Send the current catalogue as keyless records, one ``value`` per product; the
    same catalogue always gives the same values.

    ``send`` appends records to a topic, for example
    ``lambda records: kafka.write_records(records, servers, PRODUCTS_TOPIC)``.
    """
    current = records.current_products(records.product_versions(product_log))
    send(catalog.product_json(current).select("value"))


def publish_orders(purchases: DataFrame, product_log: DataFrame, send: Callable[[DataFrame], None],
                   rejects_root: str) -> None:
    """Send every purchase that can be completed from the catalogue as a keyless order
    record, and store the others with their reasons as a new version of the table at
    ``rejects_root``, before anything is sent."""
    checked = catalog.purchase_checks(purchases, records.product_versions(product_log)).checkpoint()
    storage.publish_version(catalog.purchase_rejects(checked), rejects_root)
    send(catalog.published_orders(checked).select("value"))


def store_inventory(movements: DataFrame, order_log: DataFrame, root: str) -> None:
    """Write the stock of every product as a new version of the table at ``root``. Levels
    follow from all movements and orders, so processing a batch again changes nothing."""
    storage.publish_version(inventory.product_inventory(movements, records.land_orders(order_log)), root)


def stored_inventory(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_existing(spark, root)


def write_trend_backfill(order_log: DataFrame, out_root: str) -> None:
    """Trend and recommendation records for the whole range, replaced by the
    day of the window start so a re-run is idempotent."""
    totals = trends.window_sales(trends.accepted_orders(order_log)).cache()
    try:
        day = F.to_date("window_start")
        storage.write_days(totals.withColumn("day", day), os.path.join(out_root, "trends"))
        storage.write_days(trends.trend_records(totals).withColumn("day", day),
                           os.path.join(out_root, "trend_records"))
        recs = trends.recommendation_records(trends.recommendations(totals))
        storage.write_days(recs.withColumn("day", day), os.path.join(out_root, "recommendation_records"))
    finally:
        totals.unpersist()


def write_normalized_samples(raw: DataFrame, out_path: str) -> None:
    storage.write_days(metrics.metrics_normalize(raw).withColumn("day", F.to_date("ts")), out_path)


def write_downsample(points: DataFrame, out_path: str) -> None:
    """Five-minute summaries, replacing each day present in the input."""
    storage.write_days(metrics.metric_downsample(points).withColumn("day", F.to_date("window_start")), out_path)


def expire_samples(spark: SparkSession, root: str, as_of: dt.datetime = maintenance.DEFAULT_AS_OF,
                   retention_days: int = maintenance.METRIC_RETENTION_DAYS) -> None:
    """Take expired samples out of a table written with ``storage.store_days``: whole days
    by leaving them out of its list, and rows of the day that the cut-off divides."""
    storage.expire_before(spark, root, "ts", as_of - dt.timedelta(days=retention_days))


def expire_messages(spark: SparkSession, root: str, topic: str, as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> None:
    """The same for the stored messages of one topic, after its own retention."""
    days = maintenance.TOPIC_RETENTION_DAYS[topic]
    storage.expire_before(spark, root, "timestamp", as_of - dt.timedelta(days=days))


def age_samples(spark: SparkSession, root: str, as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> None:
    """Replace expired raw samples of a stored metric table by hourly summaries. Only days
    with such samples are read and written, and their raw rows leave the table's list in
    the same step that lists the summaries."""
    last = (as_of - dt.timedelta(days=maintenance.METRIC_RETENTION_DAYS)).strftime("%Y-%m-%d")
    early = [day for day in storage.live_days(spark, root) if day <= last]
    raw = storage.read_days(spark, root, early).where(metrics.due_for_summary(as_of))
    days = [r[0] for r in raw.select(F.date_format("ts", "yyyy-MM-dd")).distinct().collect()]
    if days:
        storage.store_days(metrics.summarize_old_hours(storage.read_days(spark, root, days), as_of), root, "ts")


def compact_trend_table(spark: SparkSession, table_root: str,
                        as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> None:
    """Rewrite the stored trend topic compacted; readers keep the previous
    version until the pointer switches."""
    current = storage.read_existing(spark, table_root)
    compacted = maintenance.trend_compaction(current, as_of)
    keep = [c for c in current.columns if c in compacted.columns]
    storage.publish_version(compacted.select(*keep), table_root)


def append_closed_episodes(spark: SparkSession, episodes: DataFrame, history_root: str,
                           horizon: dt.datetime) -> None:
    """Add episodes that ended by ``horizon`` and are not yet stored."""
    closed = episodes.filter(F.col("ended") <= F.lit(horizon))
    stored = storage.read_current(spark, history_root)
    if stored is None:
        merged = closed
    else:
        new = closed.join(stored.select("alert", "group", "started"), on=["alert", "group", "started"],
                          how="left_anti")
        merged = stored.unionByName(new)
    storage.publish_version(merged, history_root)
