"""Trend windows and the reports on them against row-by-row versions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loomcast.operators import trends, window_reports
from loomcast.sources.messages import read_log, table_path

from brute import load, trend_windows
from conftest import data_dir

FOLDERS = ["odd", "sf0.001"]
UTC = dt.timezone.utc


def utc(ts):
    return ts.replace(tzinfo=UTC)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trend_backfill_matches_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "order_messages")
    got = {(utc(r["window_start"]), r["category"]): r["total_sales"]
           for r in trends.window_sales(trends.accepted_orders(read_log(spark, path))).collect()}
    want = trend_windows(load(path))
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_window_rank_share_and_change(spark):
    rows = [("2025-03-03 00:00:00", "A", 10.0), ("2025-03-03 00:00:00", "B", 10.0),
            ("2025-03-03 00:00:00", "C", 5.0), ("2025-03-03 00:10:00", "A", 4.0),
            ("2025-03-03 00:30:00", "A", 0.0)]
    df = spark.createDataFrame(rows, "w string, category string, total_sales double") \
        .select(F.to_timestamp("w").alias("window_start"), "category", "total_sales")
    rank = {(r["window_start"].minute, r["category"]): (r["rank"], r["share"], r["categories"])
            for r in window_reports.category_window_rank(df).collect()}
    assert rank[(0, "A")] == (1, 0.4, 3) and rank[(0, "B")] == (1, 0.4, 3) and rank[(0, "C")] == (3, 0.2, 3)
    assert rank[(30, "A")] == (1, None, 1)
    change = {(r["window_start"].minute, r["category"]): (r["previous_sales"], r["change"], r["ratio"])
              for r in window_reports.category_sales_change(df).collect()}
    assert change[(10, "A")] == (10.0, -6.0, 0.4)
    assert change[(0, "A")] == (0.0, 10.0, None)
    assert change[(30, "A")] == (0.0, 0.0, None)
    assert set(change) == {(0, "A"), (0, "B"), (0, "C"), (10, "A"), (30, "A")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_change_matches_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "order_messages")
    sums = trend_windows(load(path))
    step = dt.timedelta(minutes=10)
    trend_rows = trends.window_sales(trends.accepted_orders(read_log(spark, path)))
    got = {(utc(r["window_start"]), r["category"]): (r["total_sales"], r["previous_sales"], r["change"])
           for r in window_reports.category_sales_change(trend_rows).collect()}
    assert set(got) == set(sums)
    for (w, c), total in sums.items():
        prev = sums.get((w - step, c), 0.0)
        g_total, g_prev, g_change = got[(w, c)]
        assert math.isclose(g_total, total, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g_prev, prev, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g_change, total - prev, rel_tol=1e-9, abs_tol=1e-6)


def test_rolling_hour_and_idle_windows(spark):
    base = dt.datetime(2025, 3, 3)
    accepted = spark.createDataFrame(
        [(base + dt.timedelta(minutes=m), "A", 1.0) for m in (5, 25, 65)],
        "arrival_ts timestamp, category string, price double")
    rolling = {r["window_start"]: (r["total_sales"], r["orders"])
               for r in window_reports.rolling_hour_sales(accepted).collect()}
    assert rolling[base] == (2.0, 2)
    assert rolling[base + dt.timedelta(minutes=10)] == (2.0, 2)
    assert rolling[base + dt.timedelta(minutes=20)] == (2.0, 2)
    assert rolling[base + dt.timedelta(minutes=30)] == (1.0, 1)
    assert rolling[base - dt.timedelta(minutes=50)] == (1.0, 1)
    assert len(rolling) == 6 + 2 + 6 - 2  # windows holding minute 5, 25 and 65, without repeats
    present = [(base + dt.timedelta(minutes=10 * i), "A", 1.0) for i in range(120) if i not in (5, 6, 7, 50)]
    trend_rows = spark.createDataFrame(present, "window_start timestamp, category string, total_sales double")
    idle = {r["window_start"]: r["gap_windows"] for r in window_reports.idle_category_windows(trend_rows).collect()}
    assert idle == {base + dt.timedelta(minutes=50): 3, base + dt.timedelta(minutes=60): 3,
                    base + dt.timedelta(minutes=70): 3, base + dt.timedelta(minutes=500): 1}


def test_event_time_watermark_drops_behind_bound(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [  # arrival order; event time; category; price
        (t + dt.timedelta(seconds=1), t, "D", 20.1),
        (t + dt.timedelta(seconds=2), t + dt.timedelta(minutes=9, seconds=59), "D", 30.2),
        (t + dt.timedelta(seconds=3), t + dt.timedelta(minutes=10, seconds=10), "T", 50.0),
        (t + dt.timedelta(seconds=4), t + dt.timedelta(minutes=9, seconds=58), "S", 25.0),
        (t + dt.timedelta(seconds=5), t + dt.timedelta(minutes=1), "D", 99.0),
    ]
    df = spark.createDataFrame([(a, 0, i, e, c, p) for i, (a, e, c, p) in enumerate(rows)],
                               "arrival_ts timestamp, source_partition int, source_offset long, "
                               "event_ts timestamp, category string, price double")
    got = {(r["window_start"], r["category"]): (r["total_sales"], r["dropped"])
           for r in window_reports.trend_event_time(df).collect()}
    assert got[(t, "D")] == (pytest.approx(50.3), 1)
    assert got[(t, "S")] == (None, 1)  # the T order moved the watermark to 00:10:05
    assert got[(t + dt.timedelta(minutes=10), "T")] == (50.0, 0)


def test_fail_mode_stops_on_a_malformed_order(spark):
    log = read_log(spark, table_path(data_dir("odd"), "order_messages"))
    rejected = trends.rejected_orders(log).count()
    assert rejected > 0
    with pytest.raises(Exception, match="malformed order message at partition"):
        trends.accepted_orders(log, on_error="fail").count()
    # Only accepted messages: fail mode changes nothing.
    clean = trends.read_orders_leniently(log).filter("accepted").select("source_partition", "source_offset")
    good = log.join(clean.withColumnRenamed("source_partition", "partition")
                    .withColumnRenamed("source_offset", "offset"), on=["partition", "offset"], how="left_semi")
    quarantine = trends.window_sales(trends.accepted_orders(good))
    failing = trends.window_sales(trends.accepted_orders(good, on_error="fail"))
    assert quarantine.exceptAll(failing).count() == 0 and failing.exceptAll(quarantine).count() == 0
    with pytest.raises(ValueError):
        trends.read_orders_leniently(log, on_error="ignore")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_idle_windows_match_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "order_messages")
    step = dt.timedelta(minutes=10)
    windows = {}
    for w, c in trend_windows(load(path)):
        windows.setdefault(c, set()).add(w)
    want = {}
    for c, ws in windows.items():
        if len(ws) < 100:
            continue
        ordered = sorted(ws)
        for a, b in zip(ordered, ordered[1:]):
            gap = (b - a) // step - 1
            for k in range(1, gap + 1):
                want[(c, a + k * step)] = gap
    trend_rows = trends.window_sales(trends.accepted_orders(read_log(spark, path)))
    rows = window_reports.idle_category_windows(trend_rows).collect()
    got = {(r["category"], utc(r["window_start"])): r["gap_windows"] for r in rows}
    assert len(got) == len(rows)
    assert got == want
    if folder == "sf0.01":
        assert want, "regular categories have idle windows"
