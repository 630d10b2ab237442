"""Ready-to-run jobs: each reads the tables it needs from a data folder and
returns the result DataFrame (lazy; nothing is collected).

``base`` is a folder holding the landed logs and tables as parquet
(``order_messages.parquet`` and so on); it comes from the caller.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import (baskets, catalog, delivery, forecast, inventory, maintenance, message_schema, metrics,
                                price_changes, records, sales, stored_trends, trends, window_reports)
from loomcast.sources.messages import (ORDER_LOG, PRODUCT_LOG, TREND_LOG, read_log,
                                       table_path)
from loomcast.sources.tables import (METRIC_HISTORY, METRIC_POINTS, PURCHASES, RAW_SAMPLES, SHOP_SALES, STOCK_MOVEMENTS,
                                     read_metric_points, read_purchases, read_raw_samples, read_shop_sales,
                                     read_stock_movements)


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, table_path(base, ORDER_LOG))


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, table_path(base, PRODUCT_LOG))


def _trends(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, table_path(base, TREND_LOG))


def _all_logs(spark: SparkSession, base: str) -> DataFrame:
    return _orders(spark, base).unionByName(_products(spark, base)).unionByName(_trends(spark, base))


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_metric_points(spark, table_path(base, METRIC_POINTS))


# Landing and validation

def landed_orders(spark: SparkSession, base: str) -> DataFrame:
    return records.land_orders(_orders(spark, base))


def rejected_order_messages(spark: SparkSession, base: str) -> DataFrame:
    return records.order_rejects(_orders(spark, base))


def landed_product_versions(spark: SparkSession, base: str) -> DataFrame:
    return records.product_versions(_products(spark, base))


def rejected_product_messages(spark: SparkSession, base: str) -> DataFrame:
    return records.product_rejects(_products(spark, base))


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    return records.quarantine_summary({
        "orders": records.check_messages(_orders(spark, base), records.ORDER_FIELDS),
        "products": records.check_messages(_products(spark, base), records.PRODUCT_FIELDS),
    })


def current_product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return records.current_products(landed_product_versions(spark, base))


def order_consumer_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return records.distinct_outcomes(records.audit(_orders(spark, base), "order_id"))


def product_consumer_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return records.distinct_outcomes(records.audit(_products(spark, base), "id"))


# Trend job and window reports

def accepted_trend_orders(spark: SparkSession, base: str) -> DataFrame:
    return trends.accepted_orders(_orders(spark, base))


def trend_totals(spark: SparkSession, base: str) -> DataFrame:
    return trends.window_sales(accepted_trend_orders(spark, base))


def order_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    return trends.category_order_counts(accepted_trend_orders(spark, base))


def first_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return trends.first_arrival_per_window(accepted_trend_orders(spark, base))


def order_lateness(spark: SparkSession, base: str) -> DataFrame:
    return trends.late_order_report(accepted_trend_orders(spark, base))


def window_ranks(spark: SparkSession, base: str) -> DataFrame:
    return window_reports.category_window_rank(trend_totals(spark, base))


def window_changes(spark: SparkSession, base: str) -> DataFrame:
    return window_reports.category_sales_change(trend_totals(spark, base))


def hourly_rolling_sales(spark: SparkSession, base: str) -> DataFrame:
    return window_reports.rolling_hour_sales(accepted_trend_orders(spark, base))


def idle_windows(spark: SparkSession, base: str) -> DataFrame:
    return window_reports.idle_category_windows(trend_totals(spark, base))


def event_time_trends(spark: SparkSession, base: str) -> DataFrame:
    return window_reports.trend_event_time(accepted_trend_orders(spark, base))


def stored_trend_latest(spark: SparkSession, base: str) -> DataFrame:
    return stored_trends.stored_trends_latest(_trends(spark, base)).drop("emitted")


def trend_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    stored = stored_trends.stored_trends_latest(_trends(spark, base))
    return stored_trends.trend_reconciliation(stored, trend_totals(spark, base))


def stored_trend_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return stored_trends.recommendations_from_trend_messages(_trends(spark, base)).distinct()


# Sales reports

def daily_category_sales(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_category_sales(landed_orders(spark, base))


def daily_state_sales(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_state(landed_orders(spark, base))


def daily_product_popularity(spark: SparkSession, base: str) -> DataFrame:
    return sales.product_popularity(landed_orders(spark, base))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return sales.top_products_per_category(landed_orders(spark, base))


def returning_customers(spark: SparkSession, base: str) -> DataFrame:
    return sales.repeat_customers(landed_orders(spark, base))


def purchase_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return sales.customer_cohorts(landed_orders(spark, base))


def hour_of_day_profile(spark: SparkSession, base: str) -> DataFrame:
    return sales.hourly_order_profile(landed_orders(spark, base))


def estimated_customers(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_distinct_customers(landed_orders(spark, base))


def price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_price_quantiles(landed_orders(spark, base))


def heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    return sales.heavy_hitter_products(landed_orders(spark, base))


def sales_report_rollup(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_rollup(landed_orders(spark, base))


def customer_purchase_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored purchase history after a first load and an upsert of the last day, in a
    fresh folder under the session's checkpoint root."""
    from loomcast.plans import purchase_history
    from loomcast.session import checkpoint_root
    log = read_log(spark, table_path(base, ORDER_LOG))
    day = F.to_date("timestamp")
    first, last = log.agg(F.min(day), F.max(day)).first()
    if first is None:
        return sales.customer_history(landed_orders(spark, base))
    root = f"{checkpoint_root(spark)}/purchase-history-{uuid.uuid4().hex}"
    if first < last:
        purchase_history.merge_orders(log, first, last - dt.timedelta(1), root)
    purchase_history.merge_orders_day(log, last, root)
    return purchase_history.customer_history(spark, root)


# Catalogue lookups and publishing

def orders_enriched_with_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.orders_with_catalog(landed_orders(spark, base), landed_product_versions(spark, base))


def orders_without_product(spark: SparkSession, base: str) -> DataFrame:
    return catalog.orphan_orders(landed_orders(spark, base), landed_product_versions(spark, base))


def order_price_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return catalog.price_mismatch(orders_enriched_with_catalog(spark, base))


def catalog_records(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_json(current_product_catalog(spark, base)).select("id", "value")


def _purchase_checks(spark: SparkSession, base: str) -> DataFrame:
    purchases = read_purchases(spark, table_path(base, PURCHASES))
    return catalog.purchase_checks(purchases, landed_product_versions(spark, base))


def order_records_from_purchases(spark: SparkSession, base: str) -> DataFrame:
    return catalog.published_orders(_purchase_checks(spark, base))


def unpublishable_purchases(spark: SparkSession, base: str) -> DataFrame:
    return catalog.purchase_rejects(_purchase_checks(spark, base))


def price_changes_and_sales(spark: SparkSession, base: str) -> DataFrame:
    """How each product sold at the old and at the new price of every price change."""
    return price_changes.price_change_effect(landed_product_versions(spark, base), landed_orders(spark, base).checkpoint())


def forecast_orders(spark: SparkSession, base: str, cut_off: dt.datetime = forecast.DEFAULT_CUT_OFF) -> DataFrame:
    """Expected orders per category and hour of the week after ``cut_off``. Messages from
    then on are left out before anything is landed."""
    return forecast.order_forecast(records.land_orders(_orders(spark, base).where(F.col("timestamp") < F.lit(cut_off))), cut_off)


# Stock and shops

def stock_of_products(spark: SparkSession, base: str) -> DataFrame:
    """Stock of every product after all movements and orders, written to a new inventory
    table under the session's checkpoint root and read back."""
    from loomcast.plans import pipelines
    from loomcast.session import checkpoint_root
    movements = read_stock_movements(spark, table_path(base, STOCK_MOVEMENTS))
    root = f"{checkpoint_root(spark)}/inventory-{uuid.uuid4().hex}"
    pipelines.store_inventory(movements, _orders(spark, base), root)
    return pipelines.stored_inventory(spark, root)


def partner_products(spark: SparkSession, base: str) -> DataFrame:
    return baskets.bought_together(read_shop_sales(spark, table_path(base, SHOP_SALES)))


# Message-log reports and maintenance

def fields_in_messages(spark: SparkSession, base: str) -> DataFrame:
    return message_schema.message_schema_report(_all_logs(spark, base))


def repeated_order_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return delivery.duplicate_deliveries(_orders(spark, base))


def log_completeness(spark: SparkSession, base: str) -> DataFrame:
    return delivery.offset_completeness(_all_logs(spark, base))


def per_minute_message_rate(spark: SparkSession, base: str) -> DataFrame:
    return delivery.message_rate(_all_logs(spark, base))


def smoothed_message_rate(spark: SparkSession, base: str) -> DataFrame:
    return delivery.message_rate_ewma(_all_logs(spark, base))


def category_spellings(spark: SparkSession, base: str) -> DataFrame:
    return delivery.category_variants(_orders(spark, base).unionByName(_products(spark, base)))


def retained_messages(spark: SparkSession, base: str, as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> DataFrame:
    return maintenance.topic_retention(_all_logs(spark, base), as_of)


def compacted_trend_topic(spark: SparkSession, base: str,
                          as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> DataFrame:
    return maintenance.trend_compaction(_trends(spark, base), as_of)


def retained_metric_samples(spark: SparkSession, base: str,
                            as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> DataFrame:
    return maintenance.metric_retention(_points(spark, base), as_of)


# Metrics

def normalized_samples(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metrics_normalize(read_raw_samples(spark, table_path(base, RAW_SAMPLES)))


def counter_rates(spark: SparkSession, base: str) -> DataFrame:
    return metrics.counter_rate(normalized_samples(spark, base))


def aligned_samples(spark: SparkSession, base: str) -> DataFrame:
    return metrics.align_samples(_points(spark, base))


def daily_service_levels(spark: SparkSession, base: str) -> DataFrame:
    return metrics.service_levels(read_metric_points(spark, table_path(base, METRIC_HISTORY)))


def aged_metric_store(spark: SparkSession, base: str, as_of: dt.datetime = maintenance.DEFAULT_AS_OF) -> DataFrame:
    """Stored samples after ageing: written to a new table by day under the session's
    checkpoint root, aged there, and read back."""
    from loomcast.plans import pipelines, storage
    from loomcast.session import checkpoint_root
    root = f"{checkpoint_root(spark)}/metric-store-{uuid.uuid4().hex}"
    storage.store_days(metrics.stored_samples(read_metric_points(spark, table_path(base, METRIC_HISTORY))), root, "ts")
    pipelines.age_samples(spark, root, as_of)
    return storage.read_days(spark, root)


def topic_partition_totals(spark: SparkSession, base: str, metric: str = "kafka_topic_partitions",
                           label: str = "topic") -> DataFrame:
    sums = metrics.sum_by_label(metrics.grid_for(_points(spark, base), metric), label)
    return sums.select("ts", label, "value", "series")


def broker_offline(spark: SparkSession, base: str) -> DataFrame:
    return metrics.broker_offline_alert(_points(spark, base))


def under_replicated(spark: SparkSession, base: str) -> DataFrame:
    return metrics.under_replicated_alert(_points(spark, base))


def registry_absent(spark: SparkSession, base: str) -> DataFrame:
    return metrics.registry_absent_alert(_points(spark, base))


def alert_history(spark: SparkSession, base: str) -> DataFrame:
    return metrics.stock_alert_episodes(_points(spark, base))


def controller_panel(spark: SparkSession, base: str) -> DataFrame:
    return metrics.controller_count_panel(_points(spark, base))


def order_rate_series(spark: SparkSession, base: str) -> DataFrame:
    """The order topic's incoming message rate on every broker over one evening."""
    return metrics.select_series(
        _points(spark, base), "kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate",
        [("strimzi_io_name", "=~", ".*-kafka"), ("topic", "=", "retail-orders")],
        dt.datetime(2025, 3, 30, 18, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc))


def target_availability(spark: SparkSession, base: str) -> DataFrame:
    return metrics.scrape_health(_points(spark, base))


def downsampled_series(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metric_downsample(_points(spark, base))


def stored_series_catalog(spark: SparkSession, base: str) -> DataFrame:
    return metrics.series_catalog(_points(spark, base))


# Streaming jobs run to the end of the stored log

def streamed_trend_totals(spark: SparkSession, base: str) -> DataFrame:
    """The trend job's stream over the stored order log, replayed to the end
    in a fresh folder under the session's checkpoint root."""
    from loomcast.session import checkpoint_root
    from loomcast.streaming import trend_job
    work = trend_job.new_work_dir(checkpoint_root(spark), "trend-stream")
    return trend_job.replay_trends(spark, table_path(base, ORDER_LOG), work)


# Discovery

def trend_detection_report(spark: SparkSession, base: str) -> DataFrame:
    from loomcast.operators import discovery
    return discovery.trending(landed_orders(spark, base))


def customer_recommendations(spark: SparkSession, base: str) -> DataFrame:
    from loomcast.operators import discovery
    return discovery.personalized_recommendations(landed_orders(spark, base),
                                                  current_product_catalog(spark, base))
