"""Landed message logs: one row per delivered message of a partitioned topic.

A log is read with its declared envelope schema (never inferred). A message is
identified by (topic, partition, offset); a file landed twice gives exact row
copies of that identity, which ``distinct_messages`` folds into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from loomcast.session import configure

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

ORDERS_TOPIC = "retail-orders"
PRODUCTS_TOPIC = "retail-products"
TRENDS_TOPIC = "retail-trends"
RECOMMENDATIONS_TOPIC = "retail-recommendations"

# Table names of the three landed logs inside a data folder.
ORDER_LOG = "order_messages"
PRODUCT_LOG = "product_messages"
TREND_LOG = "trend_messages"

MESSAGE_ID = ["topic", "partition", "offset"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the data folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log (batch) with the declared envelope schema."""
    configure(spark)
    return spread_splits(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


def spread_splits(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer input splits than the cluster has
    cores (for example one large unsplittable file) over all cores before
    the per-row parsing. A log in many files is left alone, so at scale this
    adds no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log_stream(spark: SparkSession, path: str | DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log as a stream of new files with the envelope schema.

    ``path`` may be a folder of parquet files or a single file; for a file the
    stream watches its folder and accepts only that file name. A streaming
    DataFrame with the envelope columns (for example a Kafka topic from
    ``loomcast.sources.kafka.read_topic_stream``) is returned as it is, so
    every streaming job runs on either transport.
    """
    configure(spark)
    if isinstance(path, DataFrame):
        if not path.isStreaming:
            raise ValueError("a log given as a DataFrame must be a streaming DataFrame")
        return path
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _split_file(path)
    if name:
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return reader.parquet(path)


def distinct_messages(log: DataFrame) -> DataFrame:
    """Fold exact row copies: one row per (topic, partition, offset).

    Copies of one message are identical, so any survivor is right. The partial
    aggregate before the shuffle collapses copies inside each input split.
    """
    return log.dropDuplicates(MESSAGE_ID)


def _split_file(path: str) -> tuple[str, str | None]:
    trimmed = path.rstrip("/")
    last = trimmed.rsplit("/", 1)
    if len(last) == 2 and last[1].endswith(".parquet"):
        return last[0], last[1]
    return trimmed, None
