"""Hourly order forecasts per category from the weeks before a cut-off.

A category's orders of a day of the week are the median of that day in the weeks before,
so that a single burst of orders doesn't return in the forecast. They are spread over
the week by the pattern of all categories together, because single hours of one category
hold few orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUT_OFF = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
WEEKS = 8


def median(values: list[float]) -> float:
    ordered = sorted(values)
    return (ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2


def order_forecast(orders: DataFrame, cut_off: dt.datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """Expected orders of every category for each of the 168 hours from ``cut_off`` on.

    Only orders that arrived before ``cut_off`` count. Days are counted back from it, up to
    ``WEEKS`` weeks and the first full day with orders. A category that had no order in most
    of these weeks is forecast as 0.
    """
    start = F.lit(cut_off).cast("timestamp")
    ago = F.floor((F.unix_micros(start) - F.unix_micros("arrival_ts") - 1) / 3_600_000_000)
    # One row per category and hour, combined before the shuffle.
    hourly = (orders.where(F.col("arrival_ts") < start).groupBy("category", ago.alias("ago"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    oldest = hourly.agg(F.max("ago")).first()[0]
    if oldest is None:
        return orders.sparkSession.createDataFrame([], "category string, hour timestamp, orders_forecast double")
    days = min(max(1, (oldest + 1) // 24), 7 * WEEKS)
    seen = [len(range(day, days, 7)) for day in range(7)]  # weeks that hold each day before the cut-off
    recent = hourly.where(F.col("ago") < 24 * days)
    # All categories together: a row per hour looked back, 1,344 at most.
    together = {r.ago: r.n for r in recent.groupBy("ago").agg(F.sum("n").alias("n")).collect()}
    usual = [[median([together.get(24 * (day + 7 * w) + hour, 0) for w in range(seen[day])] or [0]) for hour in range(24)] for day in range(7)]
    total = sum(map(sum, usual)) or 1
    by_hour = [sum(day[hour] for day in usual) / total for hour in range(24)]
    shares = [F.struct(F.lit(167 - 24 * day - hour).alias("slot"), F.lit(sum(usual[day]) / total * by_hour[hour]).alias("share"))
              for day in range(7) for hour in range(24)]
    daily = (recent.groupBy("category", F.floor(F.col("ago") / 24).alias("back")).agg(F.sum("n").alias("n"))
             .groupBy("category", (F.col("back") % 7).cast("int").alias("day")).agg(F.collect_list("n").alias("counts")))
    weeks = F.get(F.lit(seen), F.col("day"))
    ordered = F.sort_array(F.concat("counts", F.array_repeat(F.lit(0).cast("long"), weeks - F.size("counts"))))
    middle = (F.get(ordered, F.floor((weeks - 1) / 2).cast("int")) + F.get(ordered, F.floor(weeks / 2).cast("int"))) / 2
    levels = daily.groupBy("category").agg(F.sum(middle).alias("level"))
    known = hourly.select("category").distinct().join(levels, "category", "left")
    return known.select("category", "level", F.explode(F.array(*shares)).alias("s")).select(
        "category", F.timestamp_seconds(F.unix_timestamp(start) + F.col("s.slot") * 3600).alias("hour"),
        (F.coalesce("level", F.lit(0.0)) * F.col("s.share")).alias("orders_forecast"))
