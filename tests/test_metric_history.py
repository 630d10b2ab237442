"""Aged metric stores and daily service levels against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import brute
import pytest

from loomcast.operators import metrics
from loomcast.plans import jobs
from loomcast.sources.messages import table_path
from loomcast.sources.tables import read_metric_points

from conftest import data_dir

UTC = dt.timezone.utc


def utc(t):
    return t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC)


def history(base):
    return {(r["metric"], r["labels"], utc(r["ts"])): r["value"] for r in brute.load(f"{base}/metric_history.parquet")}


def plain(rows):
    """Rows by key; NaN as text, so that it equals itself."""
    show = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else round(v, 6) if isinstance(v, float) else v
    return {(r[0], r[1], r[2], utc(r[3])): tuple(map(show, r[4:])) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aged_store_equals_summing_up_raw_samples(spark, folder):
    base = data_dir(folder)
    as_of = dt.datetime(2025, 3, 30, 23, 20, tzinfo=UTC)
    cut = (as_of - dt.timedelta(days=10)).replace(minute=0)
    hours, want = defaultdict(list), []
    for (metric, labels, ts), value in history(base).items():
        if ts < cut:
            hours[metric, labels, "hour", ts.replace(minute=0, second=0, microsecond=0)].append((ts, value))
        else:
            hours[metric, labels, "raw", ts].append((ts, value))
    for key, own in hours.items():
        real = [v for _, v in own if not math.isnan(v)]
        want.append((*key, len(own), *((min(real), max(real), sum(real) / len(real)) if real else [None] * 3), max(own)[1]))
    names = ["metric", "labels", "resolution", "ts", "samples", "min_value", "max_value", "avg_value", "last_value"]
    found = jobs.aged_metric_store(spark, base, as_of)
    assert plain(found.select(names).collect()) == plain(want)
    # In steps, and again, ageing gives the same rows.
    steps = metrics.stored_samples(read_metric_points(spark, table_path(base, "metric_history")))
    for days in (9, 3, 0, 0, 5):
        steps = metrics.summarize_old_hours(steps, as_of - dt.timedelta(days=days))
    assert plain(steps.select(names).collect()) == plain(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_service_levels_equal_counting_ticks(spark, folder):
    base = data_dir(folder)
    points = read_metric_points(spark, table_path(base, "metric_history"))
    watched, step = set(), dt.timedelta(seconds=30)
    for _, _, ts in history(base):
        tick = dt.datetime.fromtimestamp(math.ceil(ts.timestamp() / 30) * 30, UTC)
        while tick < ts + dt.timedelta(minutes=5):
            watched.add(tick)
            tick += step
    want = defaultdict(lambda: [0, 0, 0])
    for alert, rows, group in (("KafkaBrokerOffline", metrics.broker_offline_alert(points), "strimzi_io_name"),
                               ("KafkaTopicUnderReplicated", metrics.under_replicated_alert(points), None),
                               ("ApicurioRegistryDown", metrics.registry_absent_alert(points), None)):
        rows = {(r[group] if group else "", utc(r.ts)): r.state for r in rows.collect()}
        for (name, ts), state in rows.items():
            if ts in watched:
                own = want[ts.date(), alert, name]
                own[state == "firing"] += 1
                own[2] += state == "firing" and rows.get((name, ts - step)) != "firing"
    found = jobs.daily_service_levels(spark, base).collect()
    per_day = defaultdict(int)
    for ts in watched:
        per_day[ts.date()] += 1
    groups = {(r.alert, r.group) for r in found}
    assert len(found) == len(groups) * len(per_day) and len(groups) >= 3 and sum(map(sum, want.values())) > 0
    for r in found:
        assert [r.pending, r.firing, r.fired] == want.get((r.day, r.alert, r.group), [0, 0, 0])
        assert r.watched == per_day[r.day] and r.availability == pytest.approx(1 - r.firing / r.watched)
    assert set(want) <= {(r.day, r.alert, r.group) for r in found}


def test_tasks_that_store_samples_stay_small(spark, monkeypatch):
    """Copies are dropped in parts of a bounded number of samples, however large the table."""
    monkeypatch.setattr(metrics, "SAMPLES_PER_TASK", 500)
    start = dt.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [("up", f"{n % 5}", start + dt.timedelta(minutes=n // 5), float(n)) for n in range(10_000)]
    points = spark.createDataFrame([*rows, *rows[::10]], "metric string, labels string, ts timestamp, value double")
    sizes = metrics.stored_samples(points).rdd.mapPartitions(lambda own: [sum(1 for _ in own)]).collect()
    assert sum(sizes) == len(rows) and max(sizes) <= 1000
