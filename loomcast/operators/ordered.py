"""Order-dependent scans that stay balanced when one key is very large.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task, so a key holding a third of the data would stall a stage. These helpers
split each key by a bucket column (for example the hour of the timestamp),
scan within (key, bucket) in parallel, and carry values across bucket edges
through a small per-(key, bucket) table: one row per bucket, however many rows
the bucket holds. The join back uses the same keys as the window, so it reuses
that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
               bucket: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same keys that come
    before the row in ``order`` (and the row itself when ``inclusive``).

    ``bucket`` must not decrease along ``order``; NULL values are ignored.
    """
    keys = list(keys)
    last = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    scanned = df.withColumn("_within", F.max(value).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, bucket, F.max("_bucket_max").over(earlier).alias("_before"))
    joined = scanned.join(carried, on=[*keys, bucket], how="inner")
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_within", "_before")


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
               bucket: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same keys up to and
    including the row in ``order``. ``bucket`` must not decrease along ``order``.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = df.withColumn("_within", F.sum(value).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_sum"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, bucket, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_before"))
    joined = scanned.join(carried, on=[*keys, bucket], how="inner")
    return joined.withColumn(out, F.col("_within") + F.col("_before")).drop("_within", "_before")


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
             bucket: str, direction: str = "next", prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` for each v in ``values``: the value on the following
    (``direction='next'``) or preceding (``'prev'``) row of the same keys in
    ``order``; NULL at the ends. ``bucket`` must not decrease along ``order``.
    """
    keys, order, values = list(keys), list(order), list(values)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    step = F.lead if direction == "next" else F.lag
    scanned = df.withColumn("_has_adjacent", step(F.lit(True)).over(w))
    for v in values:
        scanned = scanned.withColumn(prefix + v, step(v).over(w))
    edge_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    edge_agg = F.min(edge_row) if direction == "next" else F.max(edge_row)
    edges = df.groupBy(*keys, bucket).agg(edge_agg.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    edges = edges.select(*keys, bucket, step("_edge").over(across).alias("_adjacent_edge"))
    joined = scanned.join(edges, on=[*keys, bucket], how="inner")
    for i, v in enumerate(values):
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("_has_adjacent"), F.col(prefix + v)).otherwise(F.col(f"_adjacent_edge._v{i}")))
    return joined.drop("_has_adjacent", "_adjacent_edge")


def run_starts(ticks: DataFrame, keys: Sequence[str], ts: str, step_seconds: int,
               bucket_seconds: int = 86400, out: str = "active_since") -> DataFrame:
    """Gaps and islands over a set of (keys, tick) rows.

    A run is a maximal sequence of ticks ``step_seconds`` apart. Adds ``out``,
    the first tick of the run holding each row. A tick starts a run when the
    tick one step earlier is absent (an anti join, no ordering needed); the
    start in force is the latest start at or before the tick.
    """
    from loomcast.functions.timebuckets import floor_time, shift
    keys = list(keys)
    earlier = ticks.select(*keys, shift(ts, step_seconds).alias(ts))
    starts = ticks.join(earlier, on=[*keys, ts], how="left_anti").select(
        *keys, ts, F.col(ts).alias("_start"))
    marked = (ticks.join(starts, on=[*keys, ts], how="left")
              .withColumn("_bucket", floor_time(ts, bucket_seconds)))
    result = prefix_max(marked, keys, [ts], "_start", "_bucket", out, inclusive=True)
    return result.drop("_start", "_bucket")
