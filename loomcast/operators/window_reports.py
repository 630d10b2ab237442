"""Reports over the trend job's 10-minute category windows.

All of these start from aggregated trend rows (one per window and category),
so their windows and joins touch a table whose size is set by the time span
and the number of categories, not by the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomcast.functions.timebuckets import floor_time, shift
from loomcast.operators.ordered import neighbor, prefix_max
from loomcast.operators.trends import WINDOW_SECONDS

HOUR_WINDOWS = 6
WATERMARK_DELAY_SECONDS = 5


def category_window_rank(trends: DataFrame) -> DataFrame:
    """Rank of each category within its window by sales, with its share."""
    per_window = Window.partitionBy("window_start")
    by_sales = per_window.orderBy(F.col("total_sales").desc())
    window_total = F.sum("total_sales").over(per_window)
    return trends.select(
        "window_start", "category", "total_sales",
        F.rank().over(by_sales).cast("int").alias("rank"),
        F.when(window_total != 0, F.col("total_sales") / window_total).alias("share"),
        F.count(F.lit(1)).over(per_window).cast("int").alias("categories"),
    )


def category_sales_change(trends: DataFrame) -> DataFrame:
    """Change of each category's sales against the window 10 minutes earlier.

    Each trend row is sent to its own window and, as the previous total, to
    the window after it; one aggregate then pairs them, so the trend rows are
    computed once (no self-join).
    """
    roles = F.array(
        F.struct(F.col("window_start").alias("w"), F.lit(True).alias("is_current"),
                 F.col("total_sales").alias("sales")),
        F.struct(shift("window_start", WINDOW_SECONDS).alias("w"), F.lit(False).alias("is_current"),
                 F.col("total_sales").alias("sales")))
    sent = trends.select("category", F.explode(roles).alias("r")).select(
        F.col("r.w").alias("window_start"), "category", "r.is_current", "r.sales")
    paired = sent.groupBy("window_start", "category").agg(
        F.max(F.col("is_current").cast("int")).alias("present"),
        F.max(F.when(F.col("is_current"), F.col("sales"))).alias("total_sales"),
        F.max(F.when(~F.col("is_current"), F.col("sales"))).alias("previous_sales"))
    prev = F.coalesce(F.col("previous_sales"), F.lit(0.0))
    return paired.filter(F.col("present") == 1).select(
        "window_start", "category", "total_sales", prev.alias("previous_sales"),
        (F.col("total_sales") - prev).alias("change"),
        F.when(prev != 0, F.col("total_sales") / prev).alias("ratio"),
    )


def rolling_hour_sales(accepted: DataFrame) -> DataFrame:
    """Sales per category over 60-minute windows starting every 10 minutes.

    Messages are summed once per 10-minute slice; each slice then feeds the six
    hour windows that contain it, so the expansion is over aggregated rows.
    """
    slices = (accepted.select(floor_time("arrival_ts", WINDOW_SECONDS).alias("slice"), "category", "price")
              .groupBy("slice", "category")
              .agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("orders")))
    steps = F.sequence(F.lit(0), F.lit(HOUR_WINDOWS - 1))
    expanded = slices.select("category", "sales", "orders", F.explode(steps).alias("k"), "slice")
    expanded = expanded.select(
        F.timestamp_micros(F.unix_micros("slice") - F.col("k").cast("long") * F.lit(WINDOW_SECONDS * 1_000_000))
        .alias("window_start"), "category", "sales", "orders")
    hourly = expanded.groupBy("window_start", "category").agg(
        F.sum("sales").alias("total_sales"), F.sum("orders").alias("orders"))
    return hourly.select("window_start", shift("window_start", WINDOW_SECONDS * HOUR_WINDOWS).alias("window_end"),
                         "category", "total_sales", F.col("orders").cast("long").alias("orders"))


def idle_category_windows(trends: DataFrame, min_windows: int = 100, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Empty 10-minute windows between a regular category's first and last
    window, each with the length of the empty run around it."""
    # One row per category and window: the table grows with the time span,
    # not with the order volume. It is checkpointed so the two passes of the
    # ordered scan below read it instead of recomputing the windows from the
    # log.
    present = trends.select("category", "window_start").distinct()
    counted = present.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("category")))
    present = (counted.filter(F.col("_n") >= min_windows).drop("_n")
               .withColumn("_bucket", floor_time("window_start", bucket_seconds)).checkpoint())
    with_next = neighbor(present, ["category"], ["window_start"], ["window_start"], "_bucket",
                         direction="next", prefix="next_")
    gap_us = F.unix_micros("next_window_start") - F.unix_micros("window_start")
    gaps = with_next.filter(gap_us > WINDOW_SECONDS * 1_000_000).select(
        "category", "window_start",
        (gap_us / F.lit(WINDOW_SECONDS * 1_000_000) - 1).cast("int").alias("gap_windows"))
    empty = gaps.select("category", "gap_windows",
                        F.explode(F.sequence(F.lit(1), F.col("gap_windows"))).alias("k"), "window_start")
    return empty.select(
        "category",
        F.timestamp_micros(F.unix_micros("window_start") + F.col("k").cast("long") * F.lit(WINDOW_SECONDS * 1_000_000))
        .alias("window_start"),
        "gap_windows")


def trend_event_time(accepted: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     bucket_seconds: int = 60) -> DataFrame:
    """Trend totals by the order's own time under a bounded-lateness watermark.

    Messages are taken in arrival order (timestamp, partition, offset). The
    watermark at a message is ``delay_seconds`` before the greatest event time
    of all earlier messages; a message whose event window ended at or before it
    is dropped and counted. Messages without a readable event time are left
    out. The running maximum is computed per arrival minute and carried across
    minutes, so no single task scans the whole log.

    The scan reads its input twice (per-minute maxima, then the rows), so the
    typed columns it needs are checkpointed once instead of parsing the log
    bodies twice.
    """
    readable = accepted.filter(F.col("event_ts").isNotNull()).select(
        "arrival_ts", "source_partition", "source_offset", "event_ts", "category", "price",
        floor_time("arrival_ts", bucket_seconds).alias("_bucket")).checkpoint()
    scanned = prefix_max(readable, [], ["arrival_ts", "source_partition", "source_offset"], "event_ts",
                         "_bucket", "_seen_max", inclusive=False)
    window_start = floor_time("event_ts", WINDOW_SECONDS)
    window_end = shift(window_start, WINDOW_SECONDS)
    watermark = shift("_seen_max", -delay_seconds)
    dropped = F.coalesce(window_end <= watermark, F.lit(False))
    flagged = scanned.select(window_start.alias("window_start"), "category", "price", dropped.alias("dropped"))
    return flagged.groupBy("window_start", "category").agg(
        F.sum(F.when(~F.col("dropped"), F.col("price"))).alias("total_sales"),
        F.count(F.when(F.col("dropped"), 1)).alias("dropped"),
    )
