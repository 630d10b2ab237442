"""Metric grid, alert rules, normalisation and rates against direct versions."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from loomcast.operators import delivery, metrics
from loomcast.sources.messages import read_log, table_path
from loomcast.sources.tables import read_metric_points, read_raw_samples

from brute import grid, load, runs
from conftest import data_dir

UTC = dt.timezone.utc


def utc(ts):
    return ts.replace(tzinfo=UTC)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_grid_matches_definition(spark, folder):
    path = table_path(data_dir(folder), "metric_points")
    got = {(r["metric"], r["labels"], utc(r["ts"])): (r["value"], utc(r["sample_ts"]))
           for r in metrics.align_samples(read_metric_points(spark, path)).collect()}
    want = grid(load(path))
    assert set(got) == set(want)
    for k, (v, ts) in want.items():
        assert same(got[k][0], v) and got[k][1] == ts


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_under_replicated_and_broker_offline_follow_grid(spark, folder):
    path = table_path(data_dir(folder), "metric_points")
    g = grid(load(path))
    total, by_cluster = {}, {}
    for (metric, labels, t), (v, _) in g.items():
        if metric == "kafka_server_replicamanager_underreplicatedpartitions":
            total[t] = total.get(t, 0.0) + v
        if metric == "kafka_server_replicamanager_leaders":
            key = (json.loads(labels).get("strimzi_io_name", ""), t)
            by_cluster[key] = by_cluster.get(key, 0.0) + v
    holding = {t for t, v in total.items() if not math.isnan(v) and v > 0}
    want = runs(holding)
    points = read_metric_points(spark, path)
    got = {utc(r["ts"]): (utc(r["active_since"]), r["state"])
           for r in metrics.under_replicated_alert(points).collect()}
    assert set(got) == set(want)
    for t, since in want.items():
        state = "pending" if t - since < dt.timedelta(minutes=10) else "firing"
        assert got[t] == (since, state)
    groups = {}
    for (name, t), v in by_cluster.items():
        if not math.isnan(v) and v < 3:
            groups.setdefault(name, set()).add(t)
    got = {(r["strimzi_io_name"], utc(r["ts"])): utc(r["active_since"])
           for r in metrics.broker_offline_alert(points).collect()}
    want = {(name, t): s for name, ticks in groups.items() for t, s in runs(ticks).items()}
    assert got == want


def test_alert_timing_golden_cases(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("kafka_server_replicamanager_leaders", '{"strimzi_io_name":"c-kafka"}',
             t0 + dt.timedelta(seconds=30 * i), 3.0 if i == 4 else 2.0) for i in range(30)]
    pts = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = {r["ts"]: (r["active_since"], r["state"]) for r in metrics.broker_offline_alert(pts).collect()}
    assert t0 + dt.timedelta(minutes=2) not in got
    assert got[t0 + dt.timedelta(minutes=1, seconds=30)] == (t0, "pending")
    restart = t0 + dt.timedelta(minutes=2, seconds=30)
    assert got[t0 + dt.timedelta(minutes=7)] == (restart, "pending")
    assert got[t0 + dt.timedelta(minutes=7, seconds=30)] == (restart, "firing")
    absent_rows = [("up", '{"job":"schema-registry"}', t0, 1.0),
                   ("up", '{"job":"kafka"}', t0 + dt.timedelta(minutes=20), 1.0)]
    pts = spark.createDataFrame(absent_rows, "metric string, labels string, ts timestamp, value double")
    got = {r["ts"]: (r["active_since"], r["state"]) for r in metrics.registry_absent_alert(pts).collect()}
    assert min(got) == t0 + dt.timedelta(minutes=5)
    assert got[t0 + dt.timedelta(minutes=9, seconds=30)][1] == "pending"
    assert got[t0 + dt.timedelta(minutes=10)] == (t0 + dt.timedelta(minutes=5), "firing")


def test_bean_rules(spark):
    target = '{"job":"kafka","strimzi_io_name":"m-kafka"}'
    beans = [
        "kafka.server<type=Lag, name=Max, clientId=c1, topic=t1, partition=0><>Value",
        "kafka.server<type=Lag, name=Max, clientId=c1><>Value",
        "kafka.server<type=ReplicaManager, name=LeaderCount><>Value",
        "kafka.server<type=Topic, name=In, topic=t1><>Count",
        "kafka.controller<type=KafkaController, name=ActiveControllerCount><>Value",
        "org.apache.ZooKeeperService<name0=ReplicatedServer_id1, name1=replica.2><>TickTime",
        "org.apache.ZooKeeperService<name0=ReplicatedServer_id1, name1=replica.2, name2=Leader><>PacketsSent",
        "kafka.server<type=Topic, name=In><>OneMinuteRate",
    ]
    ts = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(b, target, ts, 1.0) for b in beans] +
                                [(beans[2], '{"strimzi_io_name":"m-zookeeper"}', ts, 1.0)],
                                "bean string, target string, ts timestamp, value double")
    got = {(r["metric"], r["type"], r["labels"]) for r in metrics.metrics_normalize(raw).collect()}
    base = '"job":"kafka","strimzi_io_name":"m-kafka"'
    assert got == {
        ("kafka_server_lag_max", "gauge", '{"clientId":"c1","job":"kafka","partition":"0",'
                                          '"strimzi_io_name":"m-kafka","topic":"t1"}'),
        ("kafka_server_lag_max", "gauge", '{"clientId":"c1",' + base + '}'),
        ("kafka_server_replicamanager_leadercount", "gauge", '{' + base + '}'),
        ("kafka_server_topic_in_topic_t1_count", "counter", '{' + base + '}'),
        ("kafka_controller_kafkacontroller_activecontrollercount", "gauge", '{' + base + '}'),
        ("zookeeper_ticktime", "gauge",
         '{"job":"kafka","replicaId":"2","server":"1","strimzi_io_name":"m-kafka"}'),
        ("zookeeper_leader_packetssent", "gauge",
         '{"job":"kafka","replicaId":"2","server":"1","strimzi_io_name":"m-kafka"}'),
    }


def test_counter_rate_counts_restarts(spark):
    t0 = dt.datetime(2024, 1, 1)
    values = [10.0, 15.0, 3.0, float("nan"), 8.0, 9.0]
    rows = [("c_count", "counter", "{}", t0 + dt.timedelta(seconds=20 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "metric string, type string, labels string, ts timestamp, value double")
    got = {r["minute"]: r["increase"] for r in metrics.counter_rate(df).collect()}
    # pairs: 10->15 (+5, minute 0), 15->3 (restart +3, minute 0), 3->nan, nan->8, 8->9 (+1, minute 1)
    assert got == {t0: 8.0, t0 + dt.timedelta(minutes=1): 1.0}


def test_ewma_matches_sequential_recurrence(spark):
    path = table_path(data_dir("sf0.001"), "order_messages")
    got = {utc(r["ts"]): r["rate"] for r in
           delivery.message_rate_ewma(read_log(spark, path)).filter(F.col("topic") == "retail-orders").collect()}
    rows = {(r["partition"], r["offset"]): r["timestamp"] for r in load(path)}
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    ks = sorted(((ts - epoch) // dt.timedelta(microseconds=1)) for ts in rows.values())
    counts = {}
    for us in ks:
        k = us // 5_000_000 + 1
        counts[k] = counts.get(k, 0) + 1
    first, last = ks[0] // 5_000_000 + 1, -(-ks[-1] // 5_000_000)
    a = 1 - math.exp(-5 / 60)
    rate, want = None, {}
    for k in range(first, last + 1):
        x = counts.get(k, 0) / 5
        rate = x if rate is None else rate + a * (x - rate)
        if k % 6 == 0:
            want[epoch + dt.timedelta(microseconds=k * 5_000_000)] = rate
    assert set(got) == set(want)
    for t, v in want.items():
        assert math.isclose(got[t], v, rel_tol=1e-9, abs_tol=1e-12)


def test_ewma_across_idle_hours_and_repeated_rows(spark):
    start = dt.datetime(2025, 3, 3, 0, 59, 31, tzinfo=UTC)
    seconds = [0, 1, 1, 28, 29, 30, 64, 3 * 3600, 3 * 3600 + 7, 40 * 3600, 40 * 3600 + 90]
    rows = [("busy", 0, i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows += rows[:3] + [("single", 0, 0, start + dt.timedelta(seconds=27))]
    logs = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.topic, int(utc(r.ts).timestamp())): r.rate for r in delivery.message_rate_ewma(logs).collect()}
    base = int(start.timestamp())
    ticks = [(base + s) // 5 + 1 for s in seconds]
    rate, want = None, {("single", base + 29): 0.2}
    for k in range(ticks[0], -(-(base + seconds[-1]) // 5) + 1):
        x = ticks.count(k) / 5
        rate = x if rate is None else rate + (1 - math.exp(-5 / 60)) * (x - rate)
        if k % 6 == 0:
            want["busy", k * 5] = rate
    assert set(got) == set(want)
    for key, v in want.items():
        assert math.isclose(got[key], v, rel_tol=1e-9, abs_tol=1e-300), key


def test_normalized_samples_of_table(spark):
    path = table_path(data_dir("sf0.001"), "jmx_samples")
    out = metrics.metrics_normalize(read_raw_samples(spark, path))
    rows = out.collect()
    assert rows, "broker targets produce samples"
    for r in rows:
        labels = json.loads(r["labels"])
        assert list(labels) == sorted(labels)
        assert labels["strimzi_io_name"].endswith("-kafka")
        assert r["type"] in ("gauge", "counter")


# The export rules restated as Python patterns for the row-by-row check:
# (pattern matched in full, name template, type, rule labels as (name, group)).
PY_RULES = [
    (r"kafka\.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
     "kafka_server_{1}_{2}", "gauge", [("clientId", 3), ("topic", 4), ("partition", 5)]),
    (r"kafka\.server<type=(.+), name=(.+), clientId=(.+)><>Value", "kafka_server_{1}_{2}", "gauge",
     [("clientId", 3)]),
    (r"kafka\.server<type=(.+), name=(.+)><>Value", "kafka_server_{1}_{2}", "gauge", []),
    (r"kafka\.server<type=(.+), name=(.+)><>Count", "kafka_server_{1}_{2}_count", "counter", []),
    (r"kafka\.controller<type=(.+), name=(.+)><>Value", "kafka_controller_{1}_{2}", "gauge", []),
    (r"org\.apache\.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica\.(\d+)><>(\w+)",
     "zookeeper_{3}", "gauge", [("server", 1), ("replicaId", 2)]),
    (r"org\.apache\.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica\.(\d+), name2=(\w+)><>(\w+)",
     "zookeeper_{3}_{4}", "gauge", [("server", 1), ("replicaId", 2)]),
]


def normalize_row(bean, target):
    labels = json.loads(target) if target else None
    if not isinstance(labels, dict) or not re.fullmatch(r".*-kafka", str(labels.get("strimzi_io_name", ""))):
        return None
    for pattern, template, kind, rule_labels in PY_RULES:
        m = re.fullmatch(pattern, bean or "")
        if m:
            name = re.sub(r"[^a-z0-9_:]+", "_", template.format(*([""] + list(m.groups()))).lower())
            merged = {**labels, **{n: m.group(g) for n, g in rule_labels}}
            text = json.dumps(dict(sorted(merged.items())), separators=(",", ":"), ensure_ascii=False)
            return name, kind, text
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_normalized_samples_equal_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "jmx_samples")
    want = set()
    for r in load(path):
        named = normalize_row(r["bean"], r["target"])
        if named:
            value = "nan" if r["value"] is not None and math.isnan(r["value"]) else r["value"]
            want.add((*named, utc(r["ts"]), value))
    rows = metrics.metrics_normalize(read_raw_samples(spark, path)).collect()
    got = [(r["metric"], r["type"], r["labels"], r["ts"].replace(tzinfo=UTC),
            "nan" if r["value"] is not None and math.isnan(r["value"]) else r["value"]) for r in rows]
    assert len(got) == len(set(got)), "one row per kept sample"
    assert set(got) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counter_rate_equals_row_by_row(spark, folder):
    path = table_path(data_dir(folder), "jmx_samples")
    series = {}
    for r in load(path):
        named = normalize_row(r["bean"], r["target"])
        if named and named[1] == "counter":
            series.setdefault((named[0], named[2]), {}).setdefault(utc(r["ts"]), r["value"])
    want = {}
    for (metric, labels), points in series.items():
        ordered = sorted(points.items())
        for (_, prev), (ts, value) in zip(ordered, ordered[1:]):
            if prev is None or value is None or math.isnan(prev) or math.isnan(value):
                continue
            minute = ts.replace(second=0, microsecond=0)
            inc = value if value < prev else value - prev
            want[(metric, labels, minute)] = want.get((metric, labels, minute), 0.0) + inc
    samples = metrics.metrics_normalize(read_raw_samples(spark, path))
    got = {(r["metric"], r["labels"], utc(r["minute"])): r["increase"]
           for r in metrics.counter_rate(samples).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("matchers", [
    [],
    [("strimzi_io_name", "=~", ".*-kafka"), ("topic", "=", "retail-orders")],
    [("topic", "!=", "retail-orders"), ("absent", "=", "")],
    [("topic", "!~", "retail"), ("topic", "=~", "retail-.*|")],
])
def test_selected_series_follow_grid(spark, folder, matchers):
    path = table_path(data_dir(folder), "metric_points")
    metric = "kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate"
    start, end = dt.datetime(2025, 3, 30, 18, tzinfo=UTC), dt.datetime(2025, 3, 31, tzinfo=UTC)
    holds = {"=": lambda v, x: v == x, "!=": lambda v, x: v != x,
             "=~": lambda v, x: bool(re.fullmatch(x, v)), "!~": lambda v, x: not re.fullmatch(x, v)}
    want = {(labels, t): v for (m, labels, t), (v, _) in grid(load(path)).items()
            if m == metric and start <= t <= end
            and all(holds[op](json.loads(labels).get(name, ""), x) for name, op, x in matchers)}
    rows = metrics.select_series(read_metric_points(spark, path), metric, matchers, start, end).collect()
    got = {(r["labels"], utc(r["ts"])): r["value"] for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    assert all(same(got[k], v) for k, v in want.items())
