"""A stored purchase history per customer, kept up to date day by day.

Three tables lie under one root:

* ``history``: sums per customer, day and state that can be added up again, cut into
  buckets of customers. Merging a day rewrites only the buckets of its customers.
* ``orders``: each day's orders, by the day they arrived.
* ``repeats``: deliveries of orders that arrived on several days. Such an order counts on
  the day of its first delivery alone, whatever order days are merged in.

Merging a day again changes nothing, and completes a merge that was cut short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import records
from loomcast.plans import storage

DELIVERY = ["arrival_ts", "source_partition", "source_offset"]
CUSTOMER_DAY = ["customer_id", "day"]
BUCKETS = 256


def merge_orders(order_log: DataFrame, first_day: dt.date, last_day: dt.date, root: str, buckets: int = BUCKETS) -> None:
    """Merge the orders that arrived from ``first_day`` to ``last_day`` (UTC, both included)
    into the history at ``root``. ``buckets`` counts when the first merge makes the table."""
    spark = order_log.sparkSession
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first_day, last_day + dt.timedelta(1)))
    log = order_log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    new = _first_deliveries(log).checkpoint()

    stored = _stored_orders(spark, root, new)
    inside = F.col("day").between(F.lit(first_day), F.lit(last_day))
    others, replaced = stored.where(~inside), stored.where(inside)
    copies = others.join(new.select("order_id"), "order_id", "left_semi").select("order_id", *CUSTOMER_DAY, *DELIVERY).checkpoint()
    repeats = storage.read_current(spark, f"{root}/repeats")
    found = copies.unionByName(new.join(copies, "order_id", "left_semi").select(*copies.columns))
    repeats = (found if repeats is None else repeats.where(~inside).unionByName(found)).distinct().checkpoint()

    # Days of customers whose sums change: the merged ones, and those that share an order with them.
    changed = new.select(*CUSTOMER_DAY).union(replaced.select(*CUSTOMER_DAY)).union(copies.select(*CUSTOMER_DAY)).distinct().checkpoint()
    orders = new.unionByName(others.join(copies, CUSTOMER_DAY, "left_semi"))
    first = repeats.groupBy("order_id").agg(F.min(F.struct(*DELIVERY)).alias("first"))
    counted = orders.join(first, "order_id", "left").where(F.coalesce(F.col("first") == F.struct(*DELIVERY), F.lit(True)))
    _replace_sums(_sums_per_day(counted), changed, f"{root}/history", buckets)
    storage.publish_version(repeats, f"{root}/repeats")
    storage.write_days(new, f"{root}/orders")


def merge_orders_day(order_log: DataFrame, day: dt.date, root: str, buckets: int = BUCKETS) -> None:
    """Merge one day's orders into the history at ``root``."""
    merge_orders(order_log, day, day, root, buckets)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, spend, first and last arrival, latest name and state, and number
    of distinct states, over all merged days."""
    merged = [F.sum("orders").alias("orders"), F.sum("spend").alias("spend"), F.min("first_order").alias("first_order"),
              F.max("last_order").alias("last_order"), F.max("latest").alias("latest")]
    per_state = storage.read_days(spark, f"{root}/history").groupBy("customer_id", "customer_state").agg(*merged)
    return per_state.groupBy("customer_id").agg(*merged, F.count(F.lit(1)).alias("states")).select(
        "customer_id", "orders", "spend", "first_order", "last_order", F.col("latest.customer_name").alias("last_name"),
        F.col("latest.customer_state").alias("last_state"), "states")


def _first_deliveries(log: DataFrame) -> DataFrame:
    valid = records.valid_records(records.check_messages(log, records.ORDER_FIELDS), records.ORDER_FIELDS)
    kept = ["customer_id", "customer_name", "customer_state", "price"]
    first = F.min(F.struct(*DELIVERY, *kept)).alias("first")
    return valid.groupBy("order_id").agg(first).select("order_id", "first.*").withColumn("day", F.to_date("arrival_ts"))


def _stored_orders(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """Orders of all merged days; none before the first merge has ended."""
    if storage.current_version(spark, f"{root}/repeats") is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(f"{root}/orders")


def _sums_per_day(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*CUSTOMER_DAY, "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"), F.min("arrival_ts").alias("first_order"),
        F.max("arrival_ts").alias("last_order"),
        F.max(F.struct("arrival_ts", "order_id", "customer_name", "customer_state")).alias("latest"))


def _replace_sums(sums: DataFrame, changed: DataFrame, root: str, buckets: int) -> None:
    """Put ``sums`` in place of the rows of the customers and days in ``changed``."""
    spark = sums.sparkSession
    live = storage.live_days(spark, root)
    if live:
        buckets = int(next(iter(live)).split(" of ")[1])
    touched = [r[0] for r in changed.select(_bucket(buckets)).distinct().collect()]
    if live:
        kept = storage.read_days(spark, root, touched).join(changed, CUSTOMER_DAY, "left_anti")
        sums = sums.unionByName(kept.select(*sums.columns))
    storage.store_parts(sums.repartition(_bucket(buckets)), root, _bucket(buckets), gone=touched)


def _bucket(buckets: int) -> Column:
    """Name of a customer's bucket, which also tells how many there are."""
    return F.format_string(f"%05d of {buckets}", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))
