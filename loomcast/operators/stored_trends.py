"""Reading the stored trend topic back: latest trend per key, reconciliation
with totals recomputed from the order log, and recommendations from stored
trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.functions import json_fields as J
from loomcast.operators.trends import CONFIDENCE_SCORE, RECOMMENDATION_REASON

# Key text: 'category|window start', the start as UTC ISO-8601 ending in Z.
KEY_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
MATCH_TOLERANCE = 0.005


def stored_trends_latest(trend_log: DataFrame) -> DataFrame:
    """Newest used trend message per key, with the number of its emissions."""
    parsed = trend_log.select("key", "partition", "offset", "timestamp",
                              J.parse_body_once("value").alias("doc"))
    doc = F.col("doc")
    category = J.string_value(J.field(doc, "category"))
    stamp = J.string_value(J.field(doc, "timestamp"))
    total = J.finite_json_number(J.field(doc, "total_sales"))
    used = parsed.select(F.col("key").cast("string").alias("key"), "partition", "offset", "timestamp",
                         category.alias("category"), stamp.alias("stamp"), total.alias("total_sales")) \
        .filter(F.col("key").isNotNull() & F.col("category").isNotNull()
                & F.col("stamp").isNotNull() & F.col("total_sales").isNotNull()).distinct()
    latest = used.groupBy("key").agg(
        F.max(F.struct("timestamp", "partition", "offset", "category", "total_sales", "stamp")).alias("m"),
        F.count(F.lit(1)).alias("emissions"))
    start_text = F.regexp_extract("key", r"([^|]*)$", 1)
    window_start = F.when(F.col("key").contains("|") & start_text.rlike(KEY_TIME_TEXT),
                          start_text.try_cast("timestamp"))
    return latest.select("key", F.col("m.category").alias("category"), window_start.alias("window_start"),
                         F.col("m.total_sales").alias("total_sales"), F.col("m.stamp").alias("timestamp"),
                         "emissions", F.struct("m.timestamp", "m.partition", "m.offset").alias("emitted"))


def trend_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored against recomputed totals per window and category."""
    s = (stored.filter(F.col("window_start").isNotNull())
         .groupBy("window_start", "category")
         .agg(F.max(F.struct("emitted", "total_sales")).alias("s"))
         .select("window_start", "category", F.col("s.total_sales").alias("stored_total")))
    r = recomputed.select("window_start", "category", F.col("total_sales").alias("recomputed_total"))
    joined = s.join(r, on=["window_start", "category"], how="full_outer")
    diff = F.col("stored_total") - F.col("recomputed_total")
    status = (F.when(F.col("stored_total").isNull(), F.lit("missing_stored"))
              .when(F.col("recomputed_total").isNull(), F.lit("missing_recomputed"))
              .when(F.abs(diff) <= MATCH_TOLERANCE, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select("window_start", "category", "stored_total", "recomputed_total",
                         diff.alias("difference"), status.alias("status"))


def recommendations_from_trend_messages(trend_log: DataFrame) -> DataFrame:
    """One recommendation per trend message that is a JSON object with a
    category field (re-emissions included); copies of a message give copies."""
    parsed = trend_log.select(F.col("partition").alias("source_partition"),
                              F.col("offset").alias("source_offset"),
                              "value", J.parse_body_once("value").alias("doc"))
    doc = F.col("doc")
    cat = J.field(doc, "category")
    used = parsed.filter(J.is_object(doc) & cat.isNotNull())
    return used.select(
        "source_partition", "source_offset",
        J.string_value(J.field(doc, "timestamp")).alias("timestamp"),
        J.lenient_text(cat, J.number_text("value", "category")).alias("category"),
        F.lit(RECOMMENDATION_REASON).alias("recommendation_reason"),
        F.lit(CONFIDENCE_SCORE).alias("confidence_score"),
    )
