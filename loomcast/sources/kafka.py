"""Kafka transport for the topics, for deployments that run the Spark Kafka
connector (``spark-sql-kafka``).

The Kafka source yields exactly the envelope the landed logs carry (key, value,
topic, partition, offset, timestamp, timestampType), so every operator and
streaming job of the library accepts a topic stream in place of a log folder.
Records are written as (key, value) pairs with the topic named per write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.session import configure
from loomcast.sources.messages import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, options: dict[str, str] | None = None
                      ) -> DataFrame:
    """Subscribe to ``topic`` as a stream with the envelope columns.

    A new query starts at ``starting_offsets``; a restarted one resumes from
    the offsets in its checkpoint, which is the committed progress of that
    consumer. The query stops if messages expired before it read them; pass
    ``{"failOnDataLoss": "false"}`` as ``options`` to go on without them.
    """
    configure(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _envelope(reader.load())


def read_topic(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """The retained messages of ``topic`` as a batch DataFrame with the
    envelope columns, from earliest to latest offsets."""
    configure(spark)
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _envelope(reader.load())


def write_records(records: DataFrame, servers: str, topic: str) -> None:
    """Append (key, value) records to ``topic`` from a batch DataFrame (or a
    micro-batch inside ``foreachBatch``). ``key`` may be absent or NULL."""
    key = F.col("key").cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
    (records.select(key.alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
