"""Checkpointed consumers of the landed logs.

One streaming query per (consumer, topic), each with its own checkpoint, so
it resumes from committed progress or, on first start, from the earliest
file. The live trigger commits progress every 5 seconds. Copies of a message
(a file landed twice) are folded within the deduplication horizon.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.operators import records, stored_trends
from loomcast.sources.messages import read_log_stream

COMMIT_INTERVAL = "5 seconds"


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": COMMIT_INTERVAL}


def start_audit(spark: SparkSession, log_path: str | DataFrame, id_field: str, output_dir: str, checkpoint_dir: str,
                available_now: bool = False):
    """Run the consumer for one topic: every outcome to ``outcomes``, decode
    errors also to ``dead_letter``; a decode error never stops the query.

    Each batch replaces its own output. A message landed again gives its outcome
    again, however late; ``read_folded`` counts it once."""
    outcomes = records.audit(read_log_stream(spark, log_path), id_field)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            part = f"batch_id={batch_id}"
            batch.write.mode("overwrite").parquet(os.path.join(output_dir, "outcomes", part))
            batch.filter(F.col("status") == "decode_error").write.mode("overwrite") \
                .parquet(os.path.join(output_dir, "dead_letter", part))
        finally:
            batch.unpersist()

    return (outcomes.writeStream.outputMode("append").trigger(**_trigger(available_now))
            .option("checkpointLocation", checkpoint_dir).foreachBatch(write).start())


def start_landing(spark: SparkSession, log_path: str | DataFrame, fields: list[str], output_dir: str,
                  checkpoint_dir: str, available_now: bool = False):
    """Land an order or product log: valid messages with their typed ``fields`` go to
    ``valid``, the others with their reasons to ``quarantine``.

    Each batch replaces its own output, so a stop at any point loses and repeats
    nothing. Messages may land in any order and more than once; ``landed_orders`` and
    ``read_folded`` count each once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = records.check_messages(batch, fields).persist()
        try:
            for name, rows in (("valid", records.valid_records(checked, fields)),
                               ("quarantine", records.rejects(checked))):
                rows.write.mode("overwrite").parquet(os.path.join(output_dir, name, f"batch_id={batch_id}"))
        finally:
            checked.unpersist()

    return (read_log_stream(spark, log_path).writeStream.trigger(**_trigger(available_now))
            .option("checkpointLocation", checkpoint_dir).foreachBatch(write).start())


def landed_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed order table over everything landed so far, one row per order id."""
    return records.first_deliveries(read_folded(spark, os.path.join(output_dir, "valid")))


def read_folded(spark: SparkSession, path: str) -> DataFrame:
    """What a consumer wrote to ``path``, each message once."""
    return spark.read.parquet(path).drop("batch_id").distinct()


def start_recommendations_from_trends(spark: SparkSession, trend_log: str | DataFrame, output_dir: str,
                                      checkpoint_dir: str, available_now: bool = False):
    """Turn every stored trend message into one recommendation record with its four
    fields, null ones included; ``read_folded`` returns each message's record once."""
    fields = ("timestamp", "category", "recommendation_reason", "confidence_score")
    out = stored_trends.recommendations_from_trend_messages(read_log_stream(spark, trend_log)).withColumn(
        "value", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
    return (out.writeStream.outputMode("append").trigger(**_trigger(available_now)).format("parquet")
            .option("checkpointLocation", checkpoint_dir).option("path", output_dir).start())
