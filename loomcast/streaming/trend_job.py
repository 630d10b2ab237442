"""The live trend job as a Structured Streaming query.

Orders stream in from the landed order log (new files) or a topic, are read
leniently, and are summed per category and 10-minute arrival window in Spark's state
store (``trend_state``). The clock is the latest arrival seen. A window is published once
the clock has passed its end. A late order is never lost: the window's record is written
again under the same key, and ``emitted_trends`` returns the newest record of each window.

A replayed batch overwrites its own output instead of duplicating it, and copies of
a message count once whenever they land. Heartbeats (a ``rate`` source in live runs,
or marker files in a control folder) move the clock when no orders arrive.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from loomcast.functions.timebuckets import floor_time, shift
from loomcast.operators import trends
from loomcast.sources.kafka import write_records
from loomcast.sources.messages import RECOMMENDATIONS_TOPIC, TRENDS_TOPIC, read_log, read_log_stream
from loomcast.session import configure
from loomcast.streaming import trend_state

HEARTBEAT_SCHEMA = StructType([StructField("arrival_ts", TimestampType())])
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _heartbeats(spark: SparkSession, control_dir: str | None, rate_per_second: int | None) -> DataFrame | None:
    if control_dir:
        beats = spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(control_dir)
    elif rate_per_second:
        beats = spark.readStream.format("rate").option("rowsPerSecond", str(rate_per_second)).load() \
            .select(F.col("timestamp").alias("arrival_ts"))
    else:
        return None
    return beats.select("arrival_ts", F.lit(True).alias("heartbeat"))


def order_stream(spark: SparkSession, order_log: str | DataFrame, control_dir: str | None = None,
                 heartbeat_rate: int | None = None, max_files: int | None = None,
                 on_error: str = "quarantine") -> DataFrame:
    """Orders, accepted or not, and heartbeats as one stream."""
    configure(spark)
    parsed = trends.read_orders_leniently(read_log_stream(spark, order_log, max_files), on_error)
    orders = parsed.select("source_partition", "source_offset", "arrival_ts", "accepted", "category", "price",
                           F.lit(False).alias("heartbeat"))
    beats = _heartbeats(spark, control_dir, heartbeat_rate)
    return orders if beats is None else orders.unionByName(beats, allowMissingColumns=True)


def write_batch(batch: DataFrame, batch_id: int, output_dir: str, kafka_servers: str | None = None) -> None:
    """Write the rejected messages and the trends that one micro-batch found."""
    batch.persist()
    try:
        (batch.where("rejected_offset is not null")
         .select("source_partition", F.col("rejected_offset").alias("source_offset"), "arrival_ts")
         .write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine", f"batch_id={batch_id}")))
        start = F.timestamp_seconds("window")
        totals = batch.where("rejected_offset is null").select(
            start.alias("window_start"), shift(start, trends.WINDOW_SECONDS).alias("window_end"), "category",
            "total_sales", F.lit(trends.WINDOW_MINUTES).cast("int").alias("trend_window_minutes"))
        write_trend_outputs(totals, batch_id, output_dir, kafka_servers)
    finally:
        batch.unpersist()


def write_trend_outputs(batch: DataFrame, batch_id: int, output_dir: str,
                        kafka_servers: str | None = None) -> None:
    """Write one micro-batch: typed trends, trend records and recommendation
    records, all from the same persisted trends, under the batch id.

    With ``kafka_servers`` the records are also appended to the trends and
    recommendations topics. Those writes are at least once: a replayed batch
    sends its records again, with the same keys, so a compacted topic keeps
    one record per (category, window).
    """
    batch.persist()
    try:
        part = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, "trends", part))
        trend_recs = trends.trend_records(batch).select("key", "value")
        rec_recs = trends.recommendation_records(trends.recommendations(batch)).select("key", "value")
        trend_recs.write.mode("overwrite").parquet(os.path.join(output_dir, "trend_records", part))
        rec_recs.write.mode("overwrite").parquet(os.path.join(output_dir, "recommendation_records", part))
        if kafka_servers:
            write_records(trend_recs, kafka_servers, TRENDS_TOPIC)
            write_records(rec_recs, kafka_servers, RECOMMENDATIONS_TOPIC)
    finally:
        batch.unpersist()


def start_trend_job(spark: SparkSession, order_log: str | DataFrame, output_dir: str, checkpoint_dir: str,
                    control_dir: str | None = None, heartbeat_rate: int | None = None,
                    available_now: bool = False, trigger_seconds: int = 5,
                    kafka_servers: str | None = None, on_error: str = "quarantine", max_files: int | None = None):
    """Start the trend job; returns its query.

    ``order_log`` is a landed log folder or an envelope stream such as the
    orders topic (``loomcast.sources.kafka.read_topic_stream``); with
    ``kafka_servers`` the records are also published to their topics.
    """
    orders = order_stream(spark, order_log, control_dir, heartbeat_rate, max_files, on_error)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    writer = (trend_state.closed_totals(orders).writeStream.outputMode("append").trigger(**trigger)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda b, i: write_batch(b, i, output_dir, kafka_servers)))
    # A query keeps the settings it starts with; other streams of the session keep their store.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def emitted_trends(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest record of each window and category."""
    rows = spark.read.parquet(os.path.join(output_dir, "trends"))
    rest = [c for c in rows.columns if c not in ("window_start", "category", "batch_id")]
    newest = rows.groupBy("window_start", "category").agg(F.max(F.struct("batch_id", *rest)).alias("r"))
    return newest.select("window_start", "r.window_end", "category", "r.total_sales", "r.trend_window_minutes")


def signal_end_of_input(spark: SparkSession, control_dir: str, order_log: str) -> None:
    """Put a heartbeat at the end of the stored log's last window into the control folder, so
    that the clock closes every window."""
    last = read_log(spark, order_log).agg(F.max("timestamp").alias("last")).where("last is not null")
    end = shift(floor_time("last", trends.WINDOW_SECONDS), trends.WINDOW_SECONDS)
    last.select(end.alias("arrival_ts")).write.mode("append").parquet(control_dir)


def replay_trends(spark: SparkSession, order_log: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the streaming job over a stored order log to the end and return the
    emitted trends. With ``max_files`` the log is read in several batches, and windows
    close as the orders move the clock; a heartbeat after the last batch closes the rest.
    Orders that land later are taken up by another replay in the same folder."""
    control, output, ckpt = (os.path.join(work_dir, name) for name in ("control", "output", "checkpoint"))
    spark.createDataFrame([], HEARTBEAT_SCHEMA).write.mode("append").parquet(control)
    for final in (False, True) if max_files else (True,):
        if final:
            signal_end_of_input(spark, control, order_log)
        start_trend_job(spark, order_log, output, ckpt, control_dir=control, available_now=True,
                        max_files=max_files).awaitTermination()
    return emitted_trends(spark, output)


def new_work_dir(root: str, name: str) -> str:
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
