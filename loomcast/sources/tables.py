"""Readers for the non-log inputs: shop purchases and sales, stock and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from loomcast.session import configure
from loomcast.sources.messages import spread_splits

PURCHASE_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("product_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("customer_id", StringType()),
    StructField("customer_name", StringType()),
    StructField("customer_state", StringType()),
])

RAW_SAMPLE_SCHEMA = StructType([
    StructField("bean", StringType()),
    StructField("target", StringType()),
    StructField("ts", TimestampType()),
    StructField("value", DoubleType()),
])

METRIC_POINT_SCHEMA = StructType([
    StructField("metric", StringType()),
    StructField("labels", StringType()),
    StructField("ts", TimestampType()),
    StructField("value", DoubleType()),
])

SHOP_SALE_SCHEMA = StructType([
    StructField("sale_id", LongType()),
    StructField("basket_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("ts", TimestampType()),
])

STOCK_MOVEMENT_SCHEMA = StructType([
    StructField("movement_id", LongType()),
    StructField("product_id", StringType()),
    StructField("ts", TimestampType()),
    StructField("kind", StringType()),
    StructField("quantity", LongType()),
])

SHOP_SALES = "shop_sales"
STOCK_MOVEMENTS = "stock_movements"
PURCHASES = "purchases"
RAW_SAMPLES = "jmx_samples"
METRIC_POINTS = "metric_points"
METRIC_HISTORY = "metric_history"


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


def read_raw_samples(spark: SparkSession, path: str) -> DataFrame:
    """Raw beans; an under-split scan is spread before the per-row rule
    matching."""
    configure(spark)
    return spread_splits(spark.read.schema(RAW_SAMPLE_SCHEMA).parquet(path))


def read_metric_points(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(METRIC_POINT_SCHEMA).parquet(path)


def read_shop_sales(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(SHOP_SALE_SCHEMA).parquet(path)


def read_stock_movements(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(STOCK_MOVEMENT_SCHEMA).parquet(path)
