"""Queries against their reference SQL, run by DuckDB over the same files."""

import datetime as dt
import math

import duckdb
import pytest

from loomcast.operators import baskets, delivery, maintenance, metrics
from loomcast.plans import jobs

from conftest import data_dir

TABLES = ["order_messages", "product_messages", "trend_messages", "metric_points", "shop_sales"]

CASES = {
    "bought_together": (baskets.BOUGHT_TOGETHER_SQL, jobs.partner_products),
    "align_samples": (metrics.ALIGN_SAMPLES_SQL, jobs.aligned_samples),
    "partitions_by_topic": (metrics.PARTITIONS_BY_TOPIC_SQL, jobs.topic_partition_totals),
    "under_replicated_alert": (metrics.UNDER_REPLICATED_ALERT_SQL, jobs.under_replicated),
    "broker_offline_alert": (metrics.BROKER_OFFLINE_ALERT_SQL, jobs.broker_offline),
    "registry_absent_alert": (metrics.REGISTRY_ABSENT_ALERT_SQL, jobs.registry_absent),
    "alert_episodes": (metrics.ALERT_EPISODES_SQL, jobs.alert_history),
    "controller_count_panel": (metrics.CONTROLLER_COUNT_PANEL_SQL, jobs.controller_panel),
    "scrape_health": (metrics.SCRAPE_HEALTH_SQL, jobs.target_availability),
    "metric_downsample": (metrics.METRIC_DOWNSAMPLE_SQL, jobs.downsampled_series),
    "series_catalog": (metrics.SERIES_CATALOG_SQL, jobs.stored_series_catalog),
    "message_rate_panel": (delivery.MESSAGE_RATE_SQL, jobs.per_minute_message_rate),
    "offset_completeness": (delivery.OFFSET_COMPLETENESS_SQL, jobs.log_completeness),
    "topic_retention": (maintenance.TOPIC_RETENTION_SQL, jobs.retained_messages),
    "trend_compaction": (maintenance.TREND_COMPACTION_SQL, jobs.compacted_trend_topic),
    "metric_retention": (maintenance.METRIC_RETENTION_SQL, jobs.retained_metric_samples),
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return tuple((v is None, "" if v is None else (str(v) if isinstance(v, float) else v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    sql, job = CASES[name]
    base = data_dir(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, base).select(*cols).collect()), key=sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
