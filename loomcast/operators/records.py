"""Validation, landing and auditing of order and product messages.

Every message is parsed once. A message passes when its body is a UTF-8 JSON
object whose required fields have the right JSON types; otherwise it carries
the sorted list of every failed rule. Valid orders land one row per order id
(the first delivery by arrival), valid products land one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.functions import json_fields as J

ORDER_FIELDS = ["order_id", "product_id", "product_name", "category", "price",
                "timestamp", "customer_id", "customer_name", "customer_state"]
PRODUCT_FIELDS = ["id", "name", "category", "price", "color"]
NUMBER_FIELDS = {"price"}


def _field_checks(fv: Column, schema: Column, name: str) -> tuple[Column, Column]:
    """(typed value, reason) of one required field from its VARIANT and its
    ``schema_of_variant``."""
    if name in NUMBER_FIELDS:
        value = J.strict_number(fv, schema)
    else:
        value = F.when(schema == "STRING", F.try_variant_get(fv, "$", "string"))
    reason = (F.when(fv.isNull(), F.lit(f"missing:{name}"))
              .when(value.isNull(), F.lit(f"type:{name}")))
    return value, reason


def check_messages(log: DataFrame, fields: list[str]) -> DataFrame:
    """Per delivered row: envelope id, arrival, typed fields and reasons.

    ``reasons`` is an empty array for a valid record. When the body itself fails
    (null_value, not_utf8, not_json, not_object) that is the only reason.

    The body is parsed once (a generator), each field is extracted once and
    typed once in its own projection, and the checks read those columns.
    """
    parsed = log.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value"),
        J.parse_body_once("value").alias("doc"),
    )
    ids = ["source_partition", "source_offset", "arrival_ts"]
    extracted = parsed.select(*ids, J.body_problem("value", "doc").alias("_problem"),
                              *[J.field(F.col("doc"), f).alias(f"_v_{f}") for f in fields])
    typed = extracted.select(*ids, "_problem", *[f"_v_{f}" for f in fields],
                             *[F.schema_of_variant(f"_v_{f}").alias(f"_t_{f}") for f in fields])
    checks = {f: _field_checks(F.col(f"_v_{f}"), F.col(f"_t_{f}"), f) for f in fields}
    field_reasons = F.array_sort(F.array_compact(F.array(*[r for _, r in checks.values()])))
    problem = F.col("_problem")
    reasons = F.when(problem.isNotNull(), F.array(problem)).otherwise(field_reasons)
    return typed.select(
        *ids,
        *[value.alias(name) for name, (value, _) in checks.items()],
        reasons.alias("reasons"),
    )


def rejects(checked: DataFrame) -> DataFrame:
    """One row per distinct invalid message with its comma-joined reasons.

    Filtering happens before folding copies, so only rejected rows shuffle.
    """
    return (checked.filter(F.size("reasons") > 0)
            .select("source_partition", "source_offset", "arrival_ts",
                    F.array_join("reasons", ",").alias("reasons"))
            .distinct())


def valid_records(checked: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct valid messages with their typed fields.

    Rows of one (partition, offset) are exact copies, so ``distinct`` over a
    projection that keeps the id folds exactly the copies, as a hash aggregate.
    """
    return (checked.filter(F.size("reasons") == 0)
            .select("source_partition", "source_offset", "arrival_ts", *fields)
            .distinct())


def land_orders(order_log: DataFrame) -> DataFrame:
    """Typed orders, one per order_id: the first valid delivery by envelope
    (timestamp, partition, offset), with the number of valid deliveries."""
    return first_deliveries(valid_records(check_messages(order_log, ORDER_FIELDS), ORDER_FIELDS))


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per order_id from distinct valid order messages."""
    rest = [f for f in ORDER_FIELDS if f != "order_id"]
    first = F.min(F.struct("arrival_ts", "source_partition", "source_offset", *rest))
    landed = valid.groupBy("order_id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return landed.select(
        "order_id",
        *[F.col(f"first.{f}").alias(f) for f in ["product_id", "product_name", "category", "price", "timestamp"]],
        J.parse_utc_iso(F.col("first.timestamp")).alias("event_ts"),
        *[F.col(f"first.{f}").alias(f) for f in ["customer_id", "customer_name", "customer_state"]],
        F.col("first.arrival_ts").alias("arrival_ts"),
        F.col("first.source_partition").alias("source_partition"),
        F.col("first.source_offset").alias("source_offset"),
        "deliveries",
    )


def order_rejects(order_log: DataFrame) -> DataFrame:
    return rejects(check_messages(order_log, ORDER_FIELDS))


def product_versions(product_log: DataFrame) -> DataFrame:
    """Every valid product message, one row each (republications included)."""
    valid = valid_records(check_messages(product_log, PRODUCT_FIELDS), PRODUCT_FIELDS)
    return valid.select("source_partition", "source_offset", *PRODUCT_FIELDS, "arrival_ts")


def product_rejects(product_log: DataFrame) -> DataFrame:
    return rejects(check_messages(product_log, PRODUCT_FIELDS))


def current_products(versions: DataFrame) -> DataFrame:
    """Latest valid version per exact id, with first sighting and version count."""
    latest = F.max(F.struct("arrival_ts", "source_partition", "source_offset",
                            "name", "category", "price", "color"))
    agg = versions.groupBy("id").agg(latest.alias("last"),
                                     F.min("arrival_ts").alias("first_seen"),
                                     F.count(F.lit(1)).alias("versions"))
    return agg.select("id", "last.name", "last.category", "last.price", "last.color",
                      F.col("last.arrival_ts").alias("updated_at"), "first_seen", "versions")


def audit(log: DataFrame, id_field: str) -> DataFrame:
    """What the logging consumer records for each message.

    decode_error: body not UTF-8 or not JSON; skipped: null body or JSON that is
    not an object; error: object without the id field (record 'unknown');
    success otherwise, with the id when it is a JSON string.
    """
    parsed = log.select(F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"),
                        F.col("value"), J.parse_body_once("value").alias("doc"))
    fv = J.field(F.col("doc"), id_field)
    problem = J.body_problem("value", "doc")
    status = (F.when(problem.isin(J.NOT_UTF8, J.NOT_JSON), F.lit("decode_error"))
              .when(problem.isin(J.NULL_VALUE, J.NOT_OBJECT), F.lit("skipped"))
              .when(fv.isNull(), F.lit("error"))
              .otherwise(F.lit("success")))
    record_id = (F.when(status == "error", F.lit("unknown"))
                 .when(status == "success", J.string_value(fv)))
    return parsed.select("source_partition", "source_offset",
                         status.alias("status"), record_id.alias("record_id"))


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Fold copies of one message: its outcome rows are identical."""
    return outcomes.distinct()


def quarantine_summary(checked_logs: dict[str, DataFrame]) -> DataFrame:
    """Daily producer health per log: for each UTC arrival day and failed
    rule, how many distinct messages failed it, out of how many messages
    arrived that day.

    ``checked_logs`` maps a log name (for example ``"orders"``) to the
    output of ``check_messages`` for that log. Copies are folded once per
    message, then the per-reason and per-day counts are two aggregates over
    that folded frame (the same exchange serves both).
    """
    per_log = []
    for name, checked in checked_logs.items():
        folded = (checked.select(F.to_date("arrival_ts").alias("day"), "source_partition",
                                 "source_offset", "reasons")
                  .distinct())
        totals = folded.groupBy("day").agg(F.count(F.lit(1)).alias("messages"))
        failed = (folded.select("day", F.explode("reasons").alias("reason"))
                  .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected")))
        per_log.append(failed.join(totals, on="day", how="inner").select(
            "day", F.lit(name).alias("log"), "reason", "rejected", "messages",
            (F.col("rejected") / F.col("messages")).alias("share")))
    out = per_log[0]
    for more in per_log[1:]:
        out = out.unionByName(more)
    return out
