"""Fields that messages really carry, compared with the declared records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.functions import json_fields as J
from loomcast.operators.records import NUMBER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from loomcast.sources.messages import ORDERS_TOPIC, PRODUCTS_TOPIC, TRENDS_TOPIC

DECLARED: dict[str, dict[str, str]] = {
    ORDERS_TOPIC: {f: "number" if f in NUMBER_FIELDS else "string" for f in ORDER_FIELDS},
    PRODUCTS_TOPIC: {f: "number" if f in NUMBER_FIELDS else "string" for f in PRODUCT_FIELDS},
    TRENDS_TOPIC: {"timestamp": "string", "category": "string", "total_sales": "number", "trend_window_minutes": "number"},
}


def message_schema_report(logs: DataFrame, declared: Mapping[str, Mapping[str, str]] = DECLARED) -> DataFrame:
    """One row per topic, top-level field and JSON type found, with the number and share
    of messages and when they came; ``missing`` counts messages without a declared field.

    Only bodies that are one JSON object count, and copies of a message count once. A
    message is reduced to its field names and types before anything is shuffled.
    """
    parsed = logs.select("topic", "partition", "offset", "timestamp", "value", J.parse_body_once("value").alias("doc"))
    fields = F.map_entries(F.try_variant_get("doc", "$", "map<string, variant>"))
    found = F.transform(fields, lambda e: F.struct(
        e["key"].alias("field"), F.when(e["value"].isNull(), "null").otherwise(J.kind(e["value"])).alias("json_type")))
    expected = F.lit(None).cast("array<string>")
    for topic, names in declared.items():
        expected = F.when(F.col("topic") == topic, F.array(*map(F.lit, names))).otherwise(expected)
    lacking = F.array_except(F.coalesce(expected, F.array().cast("array<string>")), F.transform("found", lambda e: e["field"]))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    messages = (parsed.where(J.is_object("doc")).select("topic", "partition", "offset", "timestamp", found.alias("found"))
                .select("topic", "partition", "offset", "timestamp", F.concat("found", missing).alias("fields"))
                .dropDuplicates(["topic", "partition", "offset"]))
    # A field with no name stands for the message itself, so that one pass counts both.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("message").alias("json_type")))
    counts = (messages.select("topic", "timestamp", F.explode(F.concat(itself, "fields")).alias("f"))
              .groupBy("topic", "f.field", "f.json_type")
              .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
              .checkpoint())
    used = counts.where("field is null").select("topic", F.col("messages").alias("used"))
    known = F.lit(False)
    for topic, names in declared.items():
        for name, kind in names.items():
            known = known | ((F.col("topic") == topic) & (F.col("field") == name) & (F.col("json_type") == kind))
    return counts.where("field is not null").join(used, "topic").select(
        "topic", "field", "json_type", known.alias("declared"), "messages", (F.col("messages") / F.col("used")).alias("share"),
        "first_seen", "last_seen")
