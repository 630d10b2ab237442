"""Stock levels per product from goods received, stocktakes and orders.

Events of one product and time are combined first. A stocktake sets the level, so a
level is the last stocktake's quantity plus the changes since. Levels are scanned
within buckets of time and carried over bucket edges, so that a product with a large
share of all events is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomcast.functions.timebuckets import floor_time

BUCKET_SECONDS = 86_400


def stock_events(movements: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per product and time: ``counted``, the quantity a stocktake found (the
    one with the highest movement id, else null), ``change`` by receipts and orders,
    and what was ``received`` and ``sold``. Copies of a movement count once; movements
    without a product or of another kind are left out."""
    moved = (movements.where(F.col("product_id").isNotNull() & F.col("kind").isin("receipt", "count"))
             .select("movement_id", "product_id", "ts", "kind", "quantity").distinct())
    took = orders.select("product_id", F.col("arrival_ts").alias("ts"), F.lit("order").alias("kind"))
    events = moved.unionByName(took, allowMissingColumns=True)
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value).otherwise(0))
    counted = F.max(F.when(F.col("kind") == "count", F.struct("movement_id", "quantity")))
    return (events.groupBy("product_id", "ts")
            .agg(counted.alias("last"), of("receipt", F.col("quantity")).alias("received"), of("order", F.lit(1)).alias("sold"))
            .select("product_id", "ts", F.col("last.quantity").alias("counted"), "received", "sold",
                    (F.col("received") - F.col("sold")).alias("change")))


def stock_levels(events: DataFrame) -> DataFrame:
    """``stock_events`` with ``level``, the stock after all events of that time.

    With ``total``, the running sum of changes, a stocktake fixes ``base``, its quantity
    less the total before it; until the next one the level is base plus total.
    """
    placed = events.withColumn("bucket", floor_time("ts", BUCKET_SECONDS))
    within = Window.partitionBy("product_id", "bucket").orderBy("ts")
    scanned = placed.withColumn("total", F.sum("change").over(within)).withColumn(
        "base", F.last(F.when(F.col("counted").isNotNull(), F.col("counted") + F.col("change") - F.col("total")), True).over(within))
    # The same step once more over buckets, one row each.
    ends = scanned.groupBy("product_id", "bucket").agg(
        F.sum("change").alias("moved"), F.max_by(F.struct("base"), "ts").alias("end"))
    before = Window.partitionBy("product_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("product_id").orderBy("bucket")
    ends = ends.withColumn("sum_before", F.coalesce(F.sum("moved").over(before), F.lit(0))).withColumn(
        "fixed", F.when(F.col("end.base").isNotNull(), F.col("end.base") - F.sum("moved").over(upto) + F.col("moved")))
    carried = ends.select("product_id", "bucket",
                          (F.coalesce(F.last("fixed", True).over(before), F.lit(0)) + F.col("sum_before")).alias("opening"))
    level = F.coalesce("base", "opening") + F.col("total")
    return (scanned.join(carried, ["product_id", "bucket"]).withColumn("level", level)
            .drop("bucket", "total", "base", "opening"))


def product_inventory(movements: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock of every product with an event: the final and the lowest level, the first
    time it was oversold, and the items received and sold."""
    levels = stock_levels(stock_events(movements, orders))
    return levels.groupBy("product_id").agg(
        F.max_by("level", "ts").alias("on_hand"), F.min("level").alias("lowest"),
        F.min(F.when(F.col("level") < 0, F.col("ts"))).alias("oversold_at"),
        F.sum("received").alias("received"), F.sum("sold").alias("sold"))
