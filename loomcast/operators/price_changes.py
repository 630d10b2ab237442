"""How products sold before and after each change of their catalogue price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomcast.functions.timebuckets import floor_time, seconds_between
from loomcast.operators.ordered import prefix_sum

BUCKET_SECONDS = 86_400


def price_periods(versions: DataFrame) -> DataFrame:
    """Start of every price of a product: its first version and each one whose price
    differs from the version just before it."""
    order = Window.partitionBy("id").orderBy("arrival_ts", "source_partition", "source_offset")
    before = F.lag("price").over(order)
    return (versions.withColumn("old_price", before).where(F.col("old_price").isNull() | (F.col("old_price") != F.col("price")))
            .select("source_partition", "source_offset", F.col("id").alias("product_id"), F.col("arrival_ts").alias("started"),
                    "old_price", F.col("price").alias("new_price")))


def price_change_effect(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per price change: orders at the old and at the new price, and per day.

    Each start of a price gets the number of the product's orders before it, by a running
    count over buckets of time. The orders of a period are the difference of two such
    counts, so no order is paired with versions. The last period ends with the last order
    of all products.
    """
    starts = price_periods(versions)
    # At one time a price starts before orders are counted, so those belong to it.
    sold = (orders.groupBy("product_id", F.col("arrival_ts").alias("started")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("turn", F.lit(1)))
    rows = starts.withColumn("turn", F.lit(0)).withColumn("n", F.lit(0).cast("long")).unionByName(sold, allowMissingColumns=True)
    rows = rows.withColumn("bucket", floor_time("started", BUCKET_SECONDS))
    order = ["started", "turn", "source_partition", "source_offset"]
    counted = prefix_sum(rows, ["product_id"], order, "n", "bucket", "before").where("turn = 0")
    totals = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    last = orders.agg(F.max("arrival_ts")).first()[0]
    by_start = Window.partitionBy("product_id").orderBy("started", "source_partition", "source_offset")
    upto = F.coalesce(F.lead("before").over(by_start), "total", F.lit(0))
    ended = F.coalesce(F.lead("started").over(by_start), F.lit(last).cast("timestamp"))
    periods = counted.join(totals, "product_id", "left").select(
        "*", (upto - F.col("before")).alias("orders_after"), (seconds_between(ended, "started") / 86_400).alias("days_after"),
        F.lag("before").over(by_start).alias("earlier"), F.lag("started").over(by_start).alias("old_start"))
    per_day = lambda n, days: F.when(days > 0, n / days)
    orders_before = F.col("before") - F.col("earlier")
    return periods.where(F.col("old_price").isNotNull()).select(
        "source_partition", "source_offset", "product_id", F.col("started").alias("changed_at"), "old_price", "new_price",
        orders_before.alias("orders_before"), "orders_after",
        per_day(orders_before, seconds_between("started", "old_start") / 86_400).alias("per_day_before"),
        per_day(F.col("orders_after"), F.col("days_after")).alias("per_day_after"))
