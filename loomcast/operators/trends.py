"""Category sales per 10-minute window: the trend job's transforms and the
reports built on its windows.

Orders are read leniently, as the trend job reads them: a message is accepted
when its body is a UTF-8 JSON object holding ``timestamp``, ``category`` and
``price`` (any JSON type); other messages are rejected to quarantine. Windows
are half-open, epoch-aligned and, by default, follow the arrival clock (the
envelope timestamp), so no order is ever late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.functions import json_fields as J
from loomcast.functions.timebuckets import floor_time, seconds_between, shift, utc_z_text

WINDOW_MINUTES = 10
WINDOW_SECONDS = WINDOW_MINUTES * 60
RECOMMENDATION_REASON = "Trending category"
CONFIDENCE_SCORE = 0.85
TREND_FIELDS = ["timestamp", "category", "price"]
# What to do with a message the lenient reader cannot accept: route it to
# quarantine and go on, or stop the job (the original job's behaviour).
ON_ERROR = ("quarantine", "fail")


def read_orders_leniently(order_log: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Per delivered row: id, arrival, accepted flag and the lenient fields.

    category and order_timestamp are text (string as is, null as 'null', other
    scalars as JSON text, containers as ''); price is a number (numeric text
    parsed, true 1.0, anything else 0.0); event_ts is the order's own time when
    its text is UTC ISO-8601.

    With ``on_error="fail"`` the first message that is not accepted fails the
    task that reads it (and so the job or streaming query), naming the
    message's partition and offset.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    parsed = order_log.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("arrival_ts"),
        "value", J.parse_body_once("value").alias("doc"),
    )
    doc = F.col("doc")
    fields = {name: J.field(doc, name) for name in TREND_FIELDS}
    accepted = J.is_object(doc)
    for fv in fields.values():
        accepted = accepted & fv.isNotNull()
    order_ts = J.lenient_text(fields["timestamp"], J.number_text("value", "timestamp"))
    if on_error == "fail":
        message = F.format_string("malformed order message at partition %d offset %d",
                                  F.col("source_partition"), F.col("source_offset"))
        accepted = F.when(accepted, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return parsed.select(
        "source_partition", "source_offset", "arrival_ts",
        accepted.alias("accepted"),
        J.lenient_text(fields["category"], J.number_text("value", "category")).alias("category"),
        J.lenient_double(fields["price"]).alias("price"),
        order_ts.alias("order_timestamp"),
        J.parse_utc_iso(order_ts).alias("event_ts"),
    )


def accepted_orders(order_log: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Distinct accepted messages (exact copies folded, retries kept)."""
    return (read_orders_leniently(order_log, on_error).filter("accepted").drop("accepted")
            .distinct())


def rejected_orders(order_log: DataFrame) -> DataFrame:
    """Distinct messages the lenient reader rejects (quarantine)."""
    return (read_orders_leniently(order_log).filter(~F.col("accepted"))
            .select("source_partition", "source_offset", "arrival_ts").distinct())


def with_window(df: DataFrame, time_col: str = "arrival_ts", seconds: int = WINDOW_SECONDS) -> DataFrame:
    start = floor_time(time_col, seconds)
    return df.withColumn("window_start", start).withColumn("window_end", shift(start, seconds))


def window_sales(accepted: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Trend rows: total price per window and exact category."""
    windowed = accepted.select(floor_time(time_col, WINDOW_SECONDS).alias("window_start"),
                               "category", "price")
    sums = windowed.groupBy("window_start", "category").agg(F.sum("price").alias("total_sales"))
    return sums.select("window_start", shift("window_start", WINDOW_SECONDS).alias("window_end"),
                       "category", "total_sales",
                       F.lit(WINDOW_MINUTES).cast("int").alias("trend_window_minutes"))


def trend_records(trends: DataFrame) -> DataFrame:
    """Trend messages: key 'category|window start' and the four-field JSON body
    whose timestamp is the window end."""
    body = F.to_json(F.struct(utc_z_text("window_end").alias("timestamp"), "category",
                              "total_sales", "trend_window_minutes"))
    key = F.concat_ws("|", "category", utc_z_text("window_start"))
    return trends.select(key.alias("key"), body.alias("value"), "window_start", "category")


def recommendations(trends: DataFrame) -> DataFrame:
    """One recommendation per trend: no threshold, ranking or personalisation."""
    return trends.select(
        utc_z_text("window_end").alias("timestamp"), "category",
        F.lit(RECOMMENDATION_REASON).alias("recommendation_reason"),
        F.lit(CONFIDENCE_SCORE).alias("confidence_score"),
        "window_start",
    )


def recommendation_records(recs: DataFrame) -> DataFrame:
    body = F.to_json(F.struct("timestamp", "category", "recommendation_reason", "confidence_score"))
    key = F.concat_ws("|", "category", utc_z_text("window_start"))
    return recs.select(key.alias("key"), body.alias("value"), "window_start", "category")


def category_order_counts(accepted: DataFrame) -> DataFrame:
    windowed = accepted.select(floor_time("arrival_ts", WINDOW_SECONDS).alias("window_start"),
                               "category", "price")
    return windowed.groupBy("window_start", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("price") == 0.0, 1)).alias("zero_price"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def first_arrival_per_window(accepted: DataFrame) -> DataFrame:
    """Order timestamp of the first message to arrive in each window and
    category, as the trend job's reducer keeps it, and whether that order is
    also the earliest by its own time."""
    windowed = accepted.withColumn("window_start", floor_time("arrival_ts", WINDOW_SECONDS))
    first = F.min(F.struct("arrival_ts", "source_partition", "source_offset",
                           "order_timestamp", "event_ts"))
    agg = windowed.groupBy("window_start", "category").agg(
        first.alias("first"), F.min("event_ts").alias("earliest"))
    own = F.col("first.event_ts")
    return agg.select(
        "window_start", "category",
        F.col("first.order_timestamp").alias("first_order_timestamp"),
        F.col("first.arrival_ts").alias("first_arrival"),
        F.when(own.isNotNull(), own <= F.col("earliest")).alias("earliest_is_first"),
    )


def late_order_report(accepted: DataFrame) -> DataFrame:
    """How far order event times lag arrival, per arrival window."""
    arrival_w = floor_time("arrival_ts", WINDOW_SECONDS)
    event_w = floor_time("event_ts", WINDOW_SECONDS)
    rows = accepted.select(
        arrival_w.alias("window_start"),
        (event_w < arrival_w).alias("moved"),
        (event_w > arrival_w).alias("ahead"),
        F.col("event_ts").isNull().alias("unreadable"),
        seconds_between("arrival_ts", "event_ts").alias("delay"),
    )
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("moved"), 1)).alias("moved"),
        F.count(F.when(F.col("ahead"), 1)).alias("ahead"),
        F.count(F.when(F.col("unreadable"), 1)).alias("unreadable"),
        F.max("delay").alias("max_delay_seconds"),
    )
