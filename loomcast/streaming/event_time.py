"""Trend totals by the order's own time as a streaming query.

The watermark trails the greatest event time seen by 5 seconds; Spark moves
it between micro-batches and drops rows whose window already closed,
reporting how many per batch. With one message per micro-batch this is the
per-message rule of ``window_reports.trend_event_time``; with larger batches
the watermark moves less often and drops fewer rows. State and watermark are
kept in the checkpoint, so a restart resumes with both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import trends
from loomcast.sources.messages import read_log_stream

DELAY = "5 seconds"


def event_time_stream(spark: SparkSession, order_log: str | DataFrame, max_files: int | None = None) -> DataFrame:
    parsed = trends.read_orders_leniently(read_log_stream(spark, order_log, max_files))
    readable = parsed.filter(F.col("accepted") & F.col("event_ts").isNotNull())
    timed = readable.withWatermark("event_ts", DELAY)
    distinct = timed.dropDuplicatesWithinWatermark(["source_partition", "source_offset"])
    w = F.window("event_ts", f"{trends.WINDOW_MINUTES} minutes")
    sums = distinct.groupBy(w.alias("w"), "category").agg(F.sum("price").alias("total_sales"))
    return sums.select(F.col("w.start").alias("window_start"), "category", "total_sales")


def start_event_time_trends(spark: SparkSession, order_log: str | DataFrame, output_dir: str, checkpoint_dir: str,
                            available_now: bool = False, trigger_seconds: int = 5):
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return (event_time_stream(spark, order_log).writeStream.outputMode("append").trigger(**trigger)
            .format("parquet").option("path", os.path.join(output_dir, "totals"))
            .option("checkpointLocation", checkpoint_dir).start())


def dropped_per_batch(query) -> list[tuple[int, int]]:
    """(batch id, rows dropped behind the watermark) from recent progress."""
    out = []
    for progress in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in progress.get("stateOperators", []))
        out.append((progress["batchId"], dropped))
    return out
