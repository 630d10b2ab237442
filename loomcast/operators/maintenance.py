"""Retention and compaction of stored topics and metric samples.

Message brokers expire whole log segments; here records are cut one by one,
by their own timestamp, so results do not depend on file layout. Cut-offs are
plain comparisons with constants, which reach the parquet scan as pushed
filters (and prune day partitions of partitioned tables).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Retention per topic, in days.
TOPIC_RETENTION_DAYS = {
    "retail-orders": 7,
    "retail-products": 30,
    "retail-trends": 90,
    "retail-recommendations": 7,
}
METRIC_RETENTION_DAYS = 10
COMPACTION_LAG_DAYS = 1
DEFAULT_AS_OF = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime) -> Column:
    """A UTC instant as a TIMESTAMP literal (comparable in pushed filters)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def retention_condition(as_of: dt.datetime, retention_days: dict[str, int] = TOPIC_RETENTION_DAYS) -> Column:
    """True for messages still retained at ``as_of``; topics without a
    retention are kept."""
    known = list(retention_days)
    kept = [(F.col("topic") == t) & (F.col("timestamp") >= _ts(as_of - dt.timedelta(days=d)))
            for t, d in retention_days.items()]
    return reduce(lambda a, b: a | b, kept) | ~F.col("topic").isin(known)


def topic_retention(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messages still retained at ``as_of``, one row per (topic, partition, offset)."""
    return (logs.filter(retention_condition(as_of))
            .select("topic", "partition", "offset", "timestamp").distinct())


def trend_compaction(trend_log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     retention_days: int = TOPIC_RETENTION_DAYS["retail-trends"],
                     min_lag_days: int = COMPACTION_LAG_DAYS) -> DataFrame:
    """Keep young messages, keyless messages, and among older keyed messages
    only the greatest offset per (partition, key); bodies are not read.

    The newest offset per key comes from an aggregate (combined before the
    shuffle, so a hot key costs one row per task) and is matched back on
    (partition, key, offset), a key with no skew.
    """
    retained = (trend_log.filter(F.col("timestamp") >= _ts(as_of - dt.timedelta(days=retention_days)))
                .select("partition", "offset", "key", "timestamp", "value").distinct())
    young = F.col("timestamp") > _ts(as_of - dt.timedelta(days=min_lag_days))
    settled = retained.filter(~young & F.col("key").isNotNull())
    newest = settled.groupBy("partition", "key").agg(F.max("offset").alias("offset"))
    kept_settled = settled.join(newest, on=["partition", "key", "offset"], how="left_semi")
    rest = retained.filter(young | F.col("key").isNull())
    return rest.unionByName(kept_settled)


def metric_retention(points: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     retention_days: int = METRIC_RETENTION_DAYS) -> DataFrame:
    """Distinct samples no older than the retention at ``as_of``."""
    cutoff = _ts(as_of - dt.timedelta(days=retention_days))
    return (points.filter(F.col("ts") >= cutoff)
            .dropDuplicates(["metric", "labels", "ts"])
            .select("metric", "labels", "ts", "value"))


# Reference SQL (DuckDB dialect) at the default as_of, used to check the
# operators above.

TOPIC_RETENTION_SQL = """
WITH logs AS (
    SELECT * FROM order_messages UNION ALL SELECT * FROM product_messages
    UNION ALL SELECT * FROM trend_messages
)
SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us(timestamp)) AS timestamp
FROM logs
WHERE (topic = 'retail-orders' AND timestamp >= TIMESTAMPTZ '2025-03-24 00:00:00+00')
   OR (topic = 'retail-products' AND timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00')
   OR (topic = 'retail-trends' AND timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00')
   OR (topic = 'retail-recommendations' AND timestamp >= TIMESTAMPTZ '2025-03-24 00:00:00+00')
   OR topic NOT IN ('retail-orders', 'retail-products', 'retail-trends', 'retail-recommendations')
"""

TREND_COMPACTION_SQL = """
WITH kept AS (
    SELECT DISTINCT "partition", "offset", key, timestamp, value FROM trend_messages
    WHERE timestamp >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
),
newest AS (
    SELECT "partition", key, max("offset") AS newest_offset FROM kept
    WHERE timestamp <= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND key IS NOT NULL
    GROUP BY "partition", key
)
SELECT k."partition", k."offset", k.key, make_timestamp(epoch_us(k.timestamp)) AS timestamp, k.value
FROM kept k LEFT JOIN newest n ON k."partition" = n."partition" AND k.key = n.key
WHERE k.timestamp > TIMESTAMPTZ '2025-03-30 00:00:00+00' OR k.key IS NULL OR k."offset" = n.newest_offset
"""

METRIC_RETENTION_SQL = """
SELECT metric, labels, make_timestamp(epoch_us(ts)) AS ts, any_value(value) AS value
FROM metric_points
WHERE ts >= TIMESTAMPTZ '2025-03-21 00:00:00+00'
GROUP BY metric, labels, ts
"""
