"""Enriching new orders with the stored catalogue as a stream.

Each micro-batch of new valid order messages is matched with the stored
product versions: the version of the product in force when the order arrived
(``catalog.as_of_versions``, a scan that never pairs an order with every
version of its product). Each delivery is written under its batch id, so a
replayed batch overwrites its own output; the
enriched order table takes each order id's first delivery, which equals the
batch enrichment over the whole log when the stored catalogue holds every
version that arrived before the orders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import catalog, records
from loomcast.sources.messages import read_log_stream


def start_order_enrichment(spark: SparkSession, order_log: str | DataFrame, versions: DataFrame, output_dir: str,
                           checkpoint_dir: str, available_now: bool = False, trigger_seconds: int = 5):
    log = read_log_stream(spark, order_log)
    checked = records.check_messages(log, records.ORDER_FIELDS)
    valid = (checked.filter(F.size("reasons") == 0).drop("reasons"))
    columns = ["order_id", "product_id", "arrival_ts", "source_partition", "source_offset",
               "price", "category", "matched", "catalog_name", "catalog_category",
               "catalog_price", "catalog_color"]

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = catalog.as_of_versions(batch, "product_id", "arrival_ts", versions)
        enriched.select(*columns).write.mode("overwrite") \
            .parquet(os.path.join(output_dir, "deliveries", f"batch_id={batch_id}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return (valid.writeStream.outputMode("append").trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir).foreachBatch(write).start())


def enriched_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per order id from the first delivery written by the stream."""
    rows = spark.read.parquet(os.path.join(output_dir, "deliveries"))
    first = F.min(F.struct("arrival_ts", "source_partition", "source_offset", "product_id", "price", "category",
                           "matched", "catalog_name", "catalog_category", "catalog_price", "catalog_color"))
    agg = rows.groupBy("order_id").agg(first.alias("f"))
    return agg.select("order_id", "f.product_id", "f.arrival_ts", "f.price", "f.category", "f.matched",
                      "f.catalog_name", "f.catalog_category", "f.catalog_price", "f.catalog_color")
