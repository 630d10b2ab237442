"""Reports on the landed message logs themselves: completeness, duplicates,
throughput and spelling variants."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loomcast.functions import json_fields as J
from loomcast.functions.timebuckets import MICROS, floor_time
from loomcast.operators.ordered import neighbor

OFFSET_BUCKET = 1 << 20
EWMA_TICK_SECONDS = 5
EWMA_WINDOW_SECONDS = 60
EWMA_REPORT_SECONDS = 30
EWMA_DECAY = math.exp(-EWMA_TICK_SECONDS / EWMA_WINDOW_SECONDS)
EWMA_HOUR = 3600 // EWMA_TICK_SECONDS


def duplicate_deliveries(order_log: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct messages, with a summary of
    the copies. Only ids seen more than once reach the distinct counts."""
    parsed = order_log.select("partition", "offset", "timestamp", "value",
                              J.parse_body_once("value").alias("doc"))
    oid = J.string_value(J.field(F.col("doc"), "order_id"))
    msgs = (parsed.select(oid.alias("order_id"), "partition", "offset", "timestamp",
                          F.sha2("value", 256).alias("body_hash"))
            .filter(F.col("order_id").isNotNull()).distinct())
    counted = msgs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    ).filter(F.col("deliveries") >= 2)
    repeated = msgs.join(counted.select("order_id"), on="order_id", how="left_semi")
    spread = repeated.groupBy("order_id").agg(
        F.count_distinct("body_hash").alias("distinct_bodies"),
        F.count_distinct("partition").alias("partitions"))
    return counted.join(spread, on="order_id", how="inner").select(
        "order_id", "deliveries", "distinct_bodies", "first_arrival", "last_arrival", "partitions")


def offset_completeness(logs: DataFrame) -> DataFrame:
    """Per topic partition: offset range, present, missing and copied offsets,
    and offsets that arrived earlier than the next lower present offset."""
    present = (logs.groupBy("topic", "partition", "offset", "timestamp")
               .agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("_bucket", F.floor(F.col("offset") / OFFSET_BUCKET)))
    with_prev = neighbor(present, ["topic", "partition"], ["offset"], ["timestamp"], "_bucket",
                         direction="prev", prefix="prev_")
    stats = with_prev.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("copies").alias("rows"),
        F.count(F.when(F.col("timestamp") < F.col("prev_timestamp"), 1)).alias("out_of_order"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return stats.select(
        "topic", "partition", "first_offset", "last_offset", "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("rows") - F.col("messages")).alias("copied_rows"),
        "out_of_order", "first_ts", "last_ts")


def message_rate(logs: DataFrame) -> DataFrame:
    """Messages, messages per second and body bytes per topic and minute."""
    msgs = logs.select("topic", "partition", "offset", "timestamp",
                       F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes")).distinct()
    per_minute = msgs.groupBy("topic", floor_time("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("nbytes").alias("bytes"))
    return per_minute.select("topic", "minute", "messages", (F.col("messages") / 60.0).alias("per_second"),
                             F.col("bytes").cast("long").alias("bytes"))


def _carry_rates(hours: pd.DataFrame) -> pd.DataFrame:
    """Rate at the start of every hour from a topic's first to its last one, given
    what each hour with messages adds by its end."""
    hours = hours.sort_values("hour")
    first, last = int(hours["hour"].iloc[0]), int(hours["hour"].max())
    added = np.zeros(last - first + 1)
    added[hours["hour"].to_numpy() - first] = hours["added"]
    # The first tick takes its count whole, so the share that smoothing would leave
    # out counts as a rate from before it.
    k, n = hours["first_k"].iloc[0], hours["first_n"].iloc[0]
    rate = EWMA_DECAY * n / EWMA_TICK_SECONDS * EWMA_DECAY ** float(first * EWMA_HOUR - k)
    carried = np.empty(len(added))
    for i, more in enumerate(added):
        carried[i] = rate
        rate = rate * EWMA_DECAY ** EWMA_HOUR + more
    return pd.DataFrame({"topic": hours["topic"].iloc[0], "hour": np.arange(first, last + 1), "carried": carried,
                         "first_k": k, "last_k": hours["last_k"].max()})


def message_rate_ewma(logs: DataFrame) -> DataFrame:
    """One-minute exponentially weighted messages-in rate per topic.

    Every 5 s the rate moves 1 - exp(-5/60) of the way to the last 5 s count per
    second (the first tick takes that count as is). The logs are read once and
    counted into 30-second blocks, which are checkpointed; rates are then scanned
    within each hour, and one rate per topic and hour is carried to the next hour.
    """
    tick_us = EWMA_TICK_SECONDS * MICROS
    per = EWMA_REPORT_SECONDS // EWMA_TICK_SECONDS
    us = F.unix_micros("timestamp")
    faded = lambda ticks: F.pow(F.lit(EWMA_DECAY), ticks)
    ticks = (logs.where("timestamp is not null").select("topic", "partition", "offset", "timestamp").distinct()
             .groupBy("topic", (F.floor(us / tick_us) + 1).alias("k"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.ceil(us / tick_us)).alias("last_k")))
    block = F.ceil(F.col("k") / per) * per
    share = (1.0 - EWMA_DECAY) * F.col("n") / EWMA_TICK_SECONDS
    blocks = (ticks.groupBy("topic", block.alias("report_k"))
              .agg(F.sum(share * faded(block - F.col("k"))).alias("added"),
                   F.min(F.struct("k", "n")).alias("first"), F.max("last_k").alias("last_k"))
              .withColumn("hour", F.ceil(F.col("report_k") / EWMA_HOUR) - 1).checkpoint())
    hours = blocks.groupBy("topic", "hour").agg(
        F.sum(F.col("added") * faded((F.col("hour") + 1) * EWMA_HOUR - F.col("report_k"))).alias("added"),
        F.min("first").alias("first"), F.max("last_k").alias("last_k"))
    carried = (hours.select("topic", "hour", "added", "last_k", F.col("first.k").alias("first_k"),
                            F.col("first.n").alias("first_n"))
               .groupBy("topic").applyInPandas(
                   _carry_rates, "topic string, hour long, carried double, first_k long, last_k long"))
    start = F.col("hour") * EWMA_HOUR
    grid = (carried.withColumn("report_k", F.explode(F.sequence(start + per, start + EWMA_HOUR, F.lit(per).cast("long"))))
            .where("report_k between first_k and last_k"))
    so_far = Window.partitionBy("topic", "hour").orderBy("report_k")
    since = F.col("report_k") - start
    grown = F.sum(F.coalesce("added", F.lit(0.0)) * faded(-since)).over(so_far)
    return (grid.join(blocks.select("topic", "hour", "report_k", "added"), on=["topic", "hour", "report_k"], how="left")
            .select("topic", F.timestamp_micros(F.col("report_k") * tick_us).alias("ts"),
                    ((F.col("carried") + grown) * faded(since)).alias("rate")))


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold().strip()
    return re.sub(r"\s+", " ", folded)


@F.pandas_udf(StringType())
def normal_category(texts: pd.Series) -> pd.Series:
    """NFKC form, case-folded, trimmed, inner white space runs made one space."""
    return texts.map(_normal_form)


def category_variants(logs: DataFrame) -> DataFrame:
    """Category spellings per topic that share a normal form.

    Raw spellings are counted first; the Unicode normalisation runs only on the
    distinct spellings, a small table.
    """
    parsed = logs.select("topic", "partition", "offset", J.parse_body_once("value").alias("doc"))
    cat = J.string_value(J.field(F.col("doc"), "category"))
    msgs = parsed.select("topic", "partition", "offset", cat.alias("category")) \
        .filter(F.col("category").isNotNull()).distinct()
    counts = msgs.groupBy("topic", "category").agg(F.count(F.lit(1)).alias("messages"))
    normal = counts.withColumn("normal_form", normal_category("category"))
    # One row per distinct spelling: the window counts spellings of a normal
    # form in the same pass, with no second read of the logs.
    same_form = Window.partitionBy("topic", "normal_form")
    return normal.select("topic", "category", "normal_form", "messages",
                         F.count(F.lit(1)).over(same_form).alias("variants"))


# Reference SQL (DuckDB dialect) over the three stored logs, used to check
# the log-level reports above.

_ALL_LOGS_SQL = """
logs AS (
    SELECT * FROM order_messages UNION ALL SELECT * FROM product_messages
    UNION ALL SELECT * FROM trend_messages
)"""

MESSAGE_RATE_SQL = "WITH" + _ALL_LOGS_SQL + """,
msgs AS (
    SELECT topic, "partition", "offset", any_value(timestamp) AS ts,
           any_value(coalesce(octet_length(value), 0)) AS nbytes
    FROM logs GROUP BY topic, "partition", "offset"
)
SELECT topic, make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS minute, count(*) AS messages,
       count(*) / 60.0 AS per_second, CAST(sum(nbytes) AS BIGINT) AS bytes
FROM msgs GROUP BY 1, 2
"""

OFFSET_COMPLETENESS_SQL = "WITH" + _ALL_LOGS_SQL + """,
present AS (
    SELECT topic, "partition", "offset", any_value(timestamp) AS ts
    FROM logs GROUP BY topic, "partition", "offset"
),
ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM present
),
copies AS (SELECT topic, "partition", count(*) AS n_rows FROM logs GROUP BY topic, "partition")
SELECT o.topic, o."partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       any_value(c.n_rows) - count(*) AS copied_rows,
       count(*) FILTER (WHERE ts < prev_ts) AS out_of_order,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
FROM ordered o JOIN copies c ON o.topic = c.topic AND o."partition" = c."partition"
GROUP BY o.topic, o."partition"
"""
