"""Broker metric queries: naming raw samples, aligning series on a grid,
summing by label, alert rules, panels and summaries.

A series is (metric, labels) where labels is JSON object text with names in
ascending order. Repeated rows of one (metric, labels, ts) count once.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.functions.timebuckets import MICROS, floor_time
from loomcast.operators.maintenance import METRIC_RETENTION_DAYS
from loomcast.operators.ordered import neighbor, run_starts

STEP_SECONDS = 30
LOOKBACK_SECONDS = 300
SERIES_BUCKET_SECONDS = 86400
SERIES = ["metric", "labels"]
SAMPLES_PER_TASK = 250_000
LABEL_MAP = "map<string,string>"

# Export rules in order: (bean pattern matched in full, name template, type,
# rule labels as (name, group)). Groups are greedy; $n refers to group n.
EXPORT_RULES = [
    (r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
     "kafka_server_$1_$2", "gauge", [("clientId", 3), ("topic", 4), ("partition", 5)]),
    (r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>Value",
     "kafka_server_$1_$2", "gauge", [("clientId", 3)]),
    (r"kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2", "gauge", []),
    (r"kafka.server<type=(.+), name=(.+)><>Count", "kafka_server_$1_$2_count", "counter", []),
    (r"kafka.controller<type=(.+), name=(.+)><>Value", "kafka_controller_$1_$2", "gauge", []),
    (r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+)><>(\w+)",
     "zookeeper_$3", "gauge", [("server", 1), ("replicaId", 2)]),
    (r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+), name2=(\w+)><>(\w+)",
     "zookeeper_$3_$4", "gauge", [("server", 1), ("replicaId", 2)]),
]
BROKER_TARGET = ".*-kafka"

# Metrics read by the stock alert rules: leaders per broker, under-replicated
# partitions, and the scrape-health series of the schema registry.
LEADERS_METRIC = "kafka_server_replicamanager_leaders"
UNDER_REPLICATED_METRIC = "kafka_server_replicamanager_underreplicatedpartitions"
UP_METRIC = "up"
STOCK_ALERT_METRICS = (LEADERS_METRIC, UNDER_REPLICATED_METRIC, UP_METRIC)


def labels_map(labels: Column | str = "labels") -> Column:
    return F.from_json(F.col(labels) if isinstance(labels, str) else labels, LABEL_MAP)


def labels_text(m: Column) -> Column:
    """Label map as JSON object text, names ascending, no white space."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def _rule_match(bean: Column, pattern: str, template: str, kind: str,
                labels: list[tuple[str, int]]) -> Column:
    full = f"^{pattern}$"
    name = F.lit(template)
    pieces = []
    rest = template
    while "$" in rest:
        head, tail = rest.split("$", 1)
        pieces.append(F.lit(head))
        pieces.append(F.regexp_extract(bean, full, int(tail[0])))
        rest = tail[1:]
    pieces.append(F.lit(rest))
    name = F.concat(*pieces)
    clean = F.regexp_replace(F.lower(name), r"[^a-z0-9_:]+", "_")
    rule_labels = (F.create_map(*[x for n, g in labels for x in (F.lit(n), F.regexp_extract(bean, full, g))])
                   if labels else F.create_map().cast(LABEL_MAP))
    return F.when(bean.rlike(full), F.struct(clean.alias("metric"), F.lit(kind).alias("type"),
                                             rule_labels.alias("rule_labels")))


def metrics_normalize(raw: DataFrame, target_pattern: str = BROKER_TARGET) -> DataFrame:
    """Named, typed, labelled samples from raw beans of broker-cluster targets.

    Rules are matched on every scanned row, before any shuffle; repeated raw
    rows give identical samples, which the final ``distinct`` folds (combined
    within each task first).
    """
    target = labels_map("target")
    kept = raw.filter(F.coalesce(target["strimzi_io_name"].rlike(f"^(?:{target_pattern})$"), F.lit(False)))
    bean = F.col("bean")
    matched = F.coalesce(*[_rule_match(bean, *rule) for rule in EXPORT_RULES])
    # The rules run once per row: as a one-row generator, the match cannot be
    # copied into the filter below it.
    named = kept.select(target.alias("target_labels"), "ts", "value", F.explode(F.array(matched)).alias("m")) \
        .filter(F.col("m").isNotNull())
    rule_names = F.map_keys("m.rule_labels")
    base = F.map_filter("target_labels", lambda k, v: ~F.array_contains(rule_names, k))
    merged = F.map_concat(base, F.col("m.rule_labels"))
    return named.select(F.col("m.metric").alias("metric"), F.col("m.type").alias("type"),
                        labels_text(merged).alias("labels"), "ts", "value").distinct()


def distinct_points(points: DataFrame) -> DataFrame:
    return points.dropDuplicates(["metric", "labels", "ts"])


def align_samples(points: DataFrame, step: int = STEP_SECONDS, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Value of every series at each epoch-aligned tick: the latest sample
    with tick - lookback < ts <= tick.

    Each sample covers the ticks from its own time up to the next sample of
    its series or the end of the lookback, whichever is first; the next
    sample comes from a per-day scan, so a long series spreads over tasks.
    """
    d = distinct_points(points).withColumn("_bucket", floor_time("ts", SERIES_BUCKET_SECONDS))
    nxt = neighbor(d, SERIES, ["ts"], ["ts"], "_bucket", direction="next", prefix="next_")
    step_us = step * MICROS
    ts_us = F.unix_micros("ts")
    end_us = F.least(ts_us + F.lit(lookback * MICROS), F.coalesce(F.unix_micros("next_ts"), F.lit(2**62)))
    first_tick = F.ceil(ts_us / F.lit(step_us)) * step_us
    last_tick = F.floor((end_us - 1) / F.lit(step_us)) * step_us
    covered = nxt.select(*SERIES, "value", F.col("ts").alias("sample_ts"),
                         first_tick.cast("long").alias("a"), last_tick.cast("long").alias("b")) \
        .filter(F.col("a") <= F.col("b"))
    ticks = covered.select(*SERIES, "value", "sample_ts",
                           F.explode(F.sequence("a", "b", F.lit(step_us).cast("long"))).alias("t"))
    return ticks.select(*SERIES, F.timestamp_micros("t").alias("ts"), "value", "sample_ts")


def grid_for(points: DataFrame, metric: str) -> DataFrame:
    """Grid of one metric; the metric filter reaches the scan."""
    return align_samples(points.filter(F.col("metric") == metric))


def sum_by_label(grid: DataFrame, label: str) -> DataFrame:
    """Per tick and label value ('' when missing): sum of grid values (NaN if
    any is NaN) and the number of series."""
    key = F.coalesce(labels_map()[label], F.lit(""))
    return grid.groupBy("ts", key.alias(label)).agg(F.sum("value").alias("value"),
                                                    F.count(F.lit(1)).alias("series"))


def _alert_rows(holding: DataFrame, keys: list[str], hold_seconds: int, alert: str, severity: str) -> DataFrame:
    runs = run_starts(holding, keys, "ts", STEP_SECONDS)
    held = F.unix_micros("ts") - F.unix_micros("active_since") < F.lit(hold_seconds * MICROS)
    state = F.when(held, F.lit("pending")).otherwise(F.lit("firing"))
    return runs.select(F.lit(alert).alias("alert"), F.lit(severity).alias("severity"), *keys,
                       "ts", "active_since", state.alias("state"))


def _holds(value: Column, op: str, threshold: float) -> Column:
    ok = value < threshold if op == "<" else value > threshold
    return value.isNotNull() & ~F.isnan(value) & ok


def broker_offline_alert(points: DataFrame, metric: str = LEADERS_METRIC,
                         label: str = "strimzi_io_name", threshold: float = 3.0,
                         hold_seconds: int = 300) -> DataFrame:
    sums = sum_by_label(grid_for(points, metric), label)
    holding = sums.filter(_holds(F.col("value"), "<", threshold)).select(label, "ts")
    return _alert_rows(holding, [label], hold_seconds, "KafkaBrokerOffline", "critical")


def under_replicated_alert(points: DataFrame,
                           metric: str = UNDER_REPLICATED_METRIC,
                           threshold: float = 0.0, hold_seconds: int = 600) -> DataFrame:
    sums = grid_for(points, metric).groupBy("ts").agg(F.sum("value").alias("value"))
    holding = sums.filter(_holds(F.col("value"), ">", threshold)).select("ts")
    return _alert_rows(holding, [], hold_seconds, "KafkaTopicUnderReplicated", "warning")


def grid_tick_range(points: DataFrame) -> tuple[int, int] | None:
    """First and last tick (epoch micros) on which any series is on the grid."""
    step_us = STEP_SECONDS * MICROS
    row = points.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
        (F.ceil(F.unix_micros("lo") / F.lit(step_us)) * step_us).alias("first"),
        (F.floor((F.unix_micros("hi") + LOOKBACK_SECONDS * MICROS - 1) / F.lit(step_us)) * step_us)
        .alias("last")).first()
    if row is None or row["first"] is None:
        return None
    return int(row["first"]), int(row["last"])


def registry_absent_alert(points: DataFrame, metric: str = UP_METRIC, label: str = "job",
                          label_value: str = "schema-registry", hold_seconds: int = 300,
                          bounds: tuple[int, int] | None = None) -> DataFrame:
    """Ticks on which no matching series is on the grid, in runs.

    The ticks span the grid of the whole sample table; pass ``bounds`` (from
    ``grid_tick_range`` of that table) when ``points`` holds only some
    metrics.
    """
    spark = points.sparkSession
    if bounds is None:
        bounds = grid_tick_range(points)
    step_us = STEP_SECONDS * MICROS
    if bounds is None:
        ticks = spark.range(0).select(F.timestamp_micros(F.col("id")).alias("ts"))
    else:
        first, last = bounds
        ticks = spark.range(first // step_us, last // step_us + 1).select(
            F.timestamp_micros(F.col("id") * step_us).alias("ts"))
    matching = points.filter((F.col("metric") == metric) & (labels_map()[label] == label_value))
    present = align_samples(matching).select("ts").distinct()
    absent = ticks.join(present, on="ts", how="left_anti")
    return _alert_rows(absent, [], hold_seconds, "ApicurioRegistryDown", "critical")


def stock_alert_episodes(points: DataFrame) -> DataFrame:
    """Episodes of the broker-offline, under-replication and registry-absent
    rules over one sample table.

    The samples of the rules' metrics are selected once and checkpointed, so
    the table is scanned twice (the tick range reads only ``ts``) however
    many rules share it, and each rule works on the small subset.
    """
    bounds = grid_tick_range(points)
    used = points.filter(F.col("metric").isin(*STOCK_ALERT_METRICS)).checkpoint()
    return alert_episodes([
        (broker_offline_alert(used), "strimzi_io_name"),
        (under_replicated_alert(used), None),
        (registry_absent_alert(used, bounds=bounds), None),
    ])


def alert_episodes(alerts: list[tuple[DataFrame, str | None]]) -> DataFrame:
    """One row per run of each alert: start, first firing tick, end, ticks.

    ``alerts`` pairs each alert's rows with its group label column (or None).
    """
    frames = []
    for rows, label in alerts:
        group = F.col(label) if label else F.lit("")
        frames.append(rows.select("alert", "severity", group.alias("group"), "ts", "active_since", "state"))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("alert", "severity", "group", F.col("active_since").alias("started")).agg(
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("fired_at"),
        F.timestamp_micros(F.unix_micros(F.max("ts")) + STEP_SECONDS * MICROS).alias("ended"),
        F.count(F.lit(1)).alias("ticks"))


def _matches(label: str, operator: str, text: str) -> Column:
    """A label matcher; a label that a series lacks has the value ''."""
    value = F.coalesce(labels_map()[label], F.lit(""))
    if operator in ("=", "!="):
        holds = value == text
    elif operator in ("=~", "!~"):
        holds = value.rlike(rf"\A(?:{text})\z")
    else:
        raise ValueError(f"unknown matcher operator {operator!r}")
    return ~holds if operator.startswith("!") else holds


def select_series(points: DataFrame, metric: str, matchers: list[tuple[str, str, str]],
                  start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Grid values of one metric's series from ``start`` to ``end``, both included.

    ``matchers`` are (label, operator, text) and must all hold: ``=`` and ``!=``
    compare the value, ``=~`` and ``!~`` match a regular expression with the whole of
    it. Metric and time range reach the scan; series are chosen before the grid."""
    low = start - dt.timedelta(seconds=LOOKBACK_SECONDS)
    chosen = points.filter((F.col("metric") == metric) & (F.col("ts") > F.lit(low)) & (F.col("ts") <= F.lit(end)))
    for matcher in matchers:
        chosen = chosen.filter(_matches(*matcher))
    return align_samples(chosen).filter(F.col("ts").between(F.lit(start), F.lit(end))).select("labels", "ts", "value")


def controller_count_panel(points: DataFrame,
                           metric: str = "kafka_controller_kafkacontroller_activecontrollercount",
                           hours: int = 6) -> DataFrame:
    """The active controller series over the last ``hours`` of data, with the
    per-cluster sum at each tick."""
    step_us = STEP_SECONDS * MICROS
    spark = points.sparkSession
    hi_us = points.agg(F.unix_micros(F.max("ts")).alias("u")).first()["u"]
    if hi_us is None:
        return spark.createDataFrame([], "labels string, pod string, ts timestamp, value double, controllers double")
    end_us = (int(hi_us) // step_us) * step_us
    start_us = end_us - hours * 3600 * MICROS
    lo = F.timestamp_micros(F.lit(start_us - LOOKBACK_SECONDS * MICROS))
    hi_ts = F.timestamp_micros(F.lit(end_us))
    recent = points.filter((F.col("metric") == metric) & (F.col("ts") > lo) & (F.col("ts") <= hi_ts))
    grid = align_samples(recent).filter(
        F.col("ts").between(F.timestamp_micros(F.lit(start_us)), hi_ts))
    m = labels_map()
    per_cluster = Window.partitionBy("ts", m["strimzi_io_name"])
    return grid.select("labels", m["pod"].alias("pod"), "ts", "value",
                       F.sum("value").over(per_cluster).alias("controllers"))


def scrape_health(points: DataFrame, metric: str = "up") -> DataFrame:
    """Hourly availability per scraped target from its up series."""
    up = distinct_points(points.filter(F.col("metric") == metric))
    per_hour = up.groupBy("labels", floor_time("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("value") == 1.0, 1)).alias("up_samples"),
        F.count(F.when(F.col("value") == 0.0, 1)).alias("down_samples"))
    m = labels_map()
    return per_hour.select(
        "labels", m["job"].alias("job"), m["pod"].alias("pod"), "hour", "samples", "up_samples",
        "down_samples", (F.col("samples") - F.col("up_samples") - F.col("down_samples")).alias("other_samples"),
        (F.col("up_samples") / F.lit(3600.0 / STEP_SECONDS)).alias("availability"))


def metric_downsample(points: DataFrame, seconds: int = 300) -> DataFrame:
    """Five-minute summaries per series; NaN samples are counted apart."""
    d = distinct_points(points)
    ok = F.when(~F.isnan("value"), F.col("value"))
    return d.groupBy(*SERIES, floor_time("ts", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_samples"),
        F.min(ok).alias("min_value"),
        F.max(ok).alias("max_value"),
        F.avg(ok).alias("avg_value"),
        F.max(F.struct("ts", "value")).getField("value").alias("last_value"))


def stored_samples(points: DataFrame) -> DataFrame:
    """Distinct samples as rows of the long-term store, which holds raw samples and
    summaries of hours (``resolution``) in the same columns.

    Samples are dealt by time into parts of ``SAMPLES_PER_TASK`` before copies are dropped,
    so a task's memory doesn't grow with the table and it writes few days.
    """
    number = F.when(~F.isnan("value"), F.col("value"))
    parts = max(1, math.ceil(points.count() / SAMPLES_PER_TASK))
    return distinct_points(points.repartitionByRange(parts, "ts", *SERIES)).select(
        *SERIES, F.lit("raw").alias("resolution"), "ts", F.lit(1).cast("long").alias("samples"), number.alias("min_value"),
        number.alias("max_value"), number.alias("avg_value"), F.col("value").alias("last_value"))


def due_for_summary(as_of: dt.datetime, retention_days: int = METRIC_RETENTION_DAYS) -> Column:
    """True for raw samples in hours that ended by ``as_of`` less the retention."""
    cut = F.lit(as_of - dt.timedelta(days=retention_days)).cast("timestamp")
    return (F.col("resolution") == "raw") & (F.col("ts") < floor_time(cut, 3600))


def summarize_old_hours(store: DataFrame, as_of: dt.datetime, retention_days: int = METRIC_RETENTION_DAYS) -> DataFrame:
    """The store with one summary for each series and old hour in place of its raw samples.

    Hours are summed up whole, so ageing again, or in several steps, gives the same rows.
    Numbers leave out NaN; ``last_value`` is that of the latest sample, whatever it is.
    """
    due = due_for_summary(as_of, retention_days)
    number = F.when(~F.isnan("last_value"), F.col("last_value"))
    hours = store.where(due).groupBy(*SERIES, floor_time("ts", 3600).alias("hour")).agg(
        F.sum("samples").alias("samples"), F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.avg(number).alias("avg_value"), F.max_by("last_value", "ts").alias("last_value"))
    return store.where(~due).unionByName(hours.withColumnRenamed("hour", "ts").withColumn("resolution", F.lit("hour")))


def watched_ticks(points: DataFrame) -> DataFrame:
    """Ticks at which any series is on the grid. Samples are reduced to the few ticks they
    first cover before these are spread over the lookback."""
    step = STEP_SECONDS * MICROS
    first = (F.ceil(F.unix_micros("ts") / F.lit(step)) * step).cast("long")
    last = (F.floor((F.unix_micros("ts") + LOOKBACK_SECONDS * MICROS - 1) / F.lit(step)) * step).cast("long")
    spans = points.select(first.alias("a"), last.alias("b")).distinct()
    return spans.select(F.explode(F.sequence("a", "b", F.lit(step).cast("long"))).alias("t")).distinct().select(
        F.timestamp_micros("t").alias("ts"))


def service_levels(points: DataFrame) -> DataFrame:
    """Per UTC day, alert and group: ticks watched, pending and firing, alerts that began
    to fire, and the share of watched ticks without a firing alert.

    Days without trouble are listed too. Runs go on over midnight, and ticks at which no
    series is on the grid count nowhere.
    """
    label = "strimzi_io_name"
    bounds = grid_tick_range(points)
    watched = watched_ticks(points).checkpoint()
    used = points.filter(F.col("metric").isin(*STOCK_ALERT_METRICS)).checkpoint()
    rules = [("KafkaBrokerOffline", broker_offline_alert(used), F.col(label)),
             ("KafkaTopicUnderReplicated", under_replicated_alert(used), F.lit("")),
             ("ApicurioRegistryDown", registry_absent_alert(used, bounds=bounds), F.lit(""))]
    states = reduce(DataFrame.unionByName, [rows.select("alert", group.alias("group"), "ts", "active_since", "state")
                                            for _, rows, group in rules])
    began = F.min(F.when(F.col("state") == "firing", F.col("ts"))).over(Window.partitionBy("alert", "group", "active_since"))
    count = lambda condition: F.count(F.when(condition, 1))
    per_day = (states.withColumn("began", began).join(watched, "ts", "left_semi")
               .groupBy(F.to_date("ts").alias("day"), "alert", "group")
               .agg(count(F.col("state") == "pending").alias("pending"), count(F.col("state") == "firing").alias("firing"),
                    count(F.col("ts") == F.col("began")).alias("fired")))
    clusters = used.where(F.col("metric") == LEADERS_METRIC).select(
        F.lit(rules[0][0]).alias("alert"), F.coalesce(labels_map()[label], F.lit("")).alias("group")).distinct()
    single = points.sparkSession.createDataFrame([(name, "") for name, _, _ in rules[1:]], "alert string, group string")
    days = watched.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("watched"))
    # Every group on every watched day: as many rows as the report has.
    span = days.agg(F.collect_list(F.struct("day", "watched")).alias("days")).first()[0]
    listed = F.array(*[F.struct(F.lit(r.day).alias("day"), F.lit(r.watched).alias("watched")) for r in span]) if span else F.array().cast(
        "array<struct<day:date,watched:bigint>>")
    groups = clusters.unionByName(single).select("alert", "group", F.explode(listed).alias("d")).select("d.*", "alert", "group")
    filled = groups.join(per_day, ["day", "alert", "group"], "left").fillna(0, ["pending", "firing", "fired"])
    return filled.select("day", "alert", "group", "watched", "pending", "firing", "fired",
                         (1 - F.col("firing") / F.col("watched")).alias("availability"))


def series_catalog(points: DataFrame) -> DataFrame:
    """Per series: first and last sample, counts and the longest silence."""
    d = distinct_points(points).withColumn("_bucket", floor_time("ts", SERIES_BUCKET_SECONDS))
    prev = neighbor(d, SERIES, ["ts"], ["ts"], "_bucket", direction="prev", prefix="prev_")
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(float(MICROS))
    agg = prev.groupBy(*SERIES).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_samples"),
        F.coalesce(F.max(gap), F.lit(0.0)).alias("max_gap_seconds"))
    return agg.select(*SERIES, "first_ts", "last_ts", "samples", "nan_samples", "max_gap_seconds",
                      F.size(labels_map()).cast("int").alias("label_count"))


def counter_rate(samples: DataFrame) -> DataFrame:
    """Per counter series and minute: increase (restarts counted from zero)
    and per-second rate, from consecutive sample pairs.

    The pairing reads the counter samples twice, so they are checkpointed
    once rather than naming the raw beans twice.
    """
    counters = samples.filter(F.col("type") == "counter").select(*SERIES, "ts", "value") \
        .dropDuplicates(["metric", "labels", "ts"]) \
        .withColumn("_bucket", floor_time("ts", SERIES_BUCKET_SECONDS)).checkpoint()
    prev = neighbor(counters, SERIES, ["ts"], ["value"], "_bucket", direction="prev", prefix="prev_")
    pairs = prev.filter(F.col("prev_value").isNotNull() & ~F.isnan("value") & ~F.isnan("prev_value"))
    inc = F.when(F.col("value") < F.col("prev_value"), F.col("value")) \
        .otherwise(F.col("value") - F.col("prev_value"))
    per_minute = pairs.groupBy(*SERIES, floor_time("ts", 60).alias("minute")).agg(F.sum(inc).alias("increase"))
    return per_minute.select(*SERIES, "minute", "increase", (F.col("increase") / 60.0).alias("per_second"))


# Reference SQL (DuckDB dialect) over the stored sample table, stating the
# same results with plain window functions; used to check the queries above.

_DISTINCT_POINTS_SQL = """
points AS (
    SELECT metric, labels, ts, any_value(value) AS value
    FROM metric_points GROUP BY metric, labels, ts
)"""

_GRID_SQL = _DISTINCT_POINTS_SQL + """,
nexts AS (
    SELECT metric, labels, value, epoch_us(ts) AS us,
           lead(epoch_us(ts)) OVER (PARTITION BY metric, labels ORDER BY ts) AS next_us
    FROM points
),
spans AS (
    SELECT metric, labels, value, us,
           us + (30000000 - us % 30000000) % 30000000 AS first_tick,
           least(us + 300000000, coalesce(next_us, us + 300000000)) AS end_us
    FROM nexts
),
grid AS (
    SELECT metric, labels, make_timestamp(t) AS ts, value, make_timestamp(us) AS sample_ts
    FROM (SELECT *, unnest(range(first_tick, end_us, 30000000)) AS t FROM spans)
)"""

ALIGN_SAMPLES_SQL = "WITH" + _GRID_SQL + """
SELECT metric, labels, ts, value, sample_ts FROM grid
"""

PARTITIONS_BY_TOPIC_SQL = "WITH" + _GRID_SQL + """
SELECT ts, coalesce(json_extract_string(labels, '$.topic'), '') AS topic,
       sum(value) AS value, count(*) AS series
FROM grid WHERE metric = 'kafka_topic_partitions'
GROUP BY 1, 2
"""

_UNDER_REPLICATED_ROWS = """
under_sums AS (
    SELECT ts, sum(value) AS v FROM grid
    WHERE metric = 'kafka_server_replicamanager_underreplicatedpartitions' GROUP BY ts
),
under_holding AS (
    SELECT ts, epoch_us(ts) // 30000000 - row_number() OVER (ORDER BY ts) AS island
    FROM under_sums WHERE NOT isnan(v) AND v > 0
),
under_runs AS (SELECT ts, min(ts) OVER (PARTITION BY island) AS active_since FROM under_holding),
under_rows AS (
    SELECT 'KafkaTopicUnderReplicated' AS alert, 'warning' AS severity, ts, active_since,
           CASE WHEN ts - active_since < INTERVAL 10 MINUTE THEN 'pending' ELSE 'firing' END AS state
    FROM under_runs
)"""

_BROKER_OFFLINE_ROWS = """
broker_sums AS (
    SELECT coalesce(json_extract_string(labels, '$.strimzi_io_name'), '') AS strimzi_io_name, ts,
           sum(value) AS v
    FROM grid WHERE metric = 'kafka_server_replicamanager_leaders' GROUP BY 1, 2
),
broker_holding AS (
    SELECT strimzi_io_name, ts,
           epoch_us(ts) // 30000000 - row_number() OVER (PARTITION BY strimzi_io_name ORDER BY ts) AS island
    FROM broker_sums WHERE NOT isnan(v) AND v < 3
),
broker_runs AS (
    SELECT strimzi_io_name, ts, min(ts) OVER (PARTITION BY strimzi_io_name, island) AS active_since
    FROM broker_holding
),
broker_rows AS (
    SELECT 'KafkaBrokerOffline' AS alert, 'critical' AS severity, strimzi_io_name, ts, active_since,
           CASE WHEN ts - active_since < INTERVAL 5 MINUTE THEN 'pending' ELSE 'firing' END AS state
    FROM broker_runs
)"""

_REGISTRY_ABSENT_ROWS = """
registry_ticks AS (
    SELECT make_timestamp(unnest(range(epoch_us(min(ts)), epoch_us(max(ts)) + 1, 30000000))) AS ts
    FROM grid
),
registry_present AS (
    SELECT DISTINCT ts FROM grid
    WHERE metric = 'up' AND json_extract_string(labels, '$.job') = 'schema-registry'
),
registry_absent AS (
    SELECT ts, epoch_us(ts) // 30000000 - row_number() OVER (ORDER BY ts) AS island
    FROM registry_ticks WHERE ts NOT IN (SELECT ts FROM registry_present)
),
registry_runs AS (SELECT ts, min(ts) OVER (PARTITION BY island) AS active_since FROM registry_absent),
registry_rows AS (
    SELECT 'ApicurioRegistryDown' AS alert, 'critical' AS severity, ts, active_since,
           CASE WHEN ts - active_since < INTERVAL 5 MINUTE THEN 'pending' ELSE 'firing' END AS state
    FROM registry_runs
)"""

UNDER_REPLICATED_ALERT_SQL = "WITH" + _GRID_SQL + "," + _UNDER_REPLICATED_ROWS + """
SELECT * FROM under_rows
"""

BROKER_OFFLINE_ALERT_SQL = "WITH" + _GRID_SQL + "," + _BROKER_OFFLINE_ROWS + """
SELECT * FROM broker_rows
"""

REGISTRY_ABSENT_ALERT_SQL = "WITH" + _GRID_SQL + "," + _REGISTRY_ABSENT_ROWS + """
SELECT * FROM registry_rows
"""

ALERT_EPISODES_SQL = ("WITH" + _GRID_SQL + "," + _UNDER_REPLICATED_ROWS + "," + _BROKER_OFFLINE_ROWS + ","
                      + _REGISTRY_ABSENT_ROWS + """,
alert_rows AS (
    SELECT alert, severity, strimzi_io_name AS grp, ts, active_since, state FROM broker_rows
    UNION ALL SELECT alert, severity, '' AS grp, ts, active_since, state FROM under_rows
    UNION ALL SELECT alert, severity, '' AS grp, ts, active_since, state FROM registry_rows
)
SELECT alert, severity, grp AS "group", active_since AS started,
       min(ts) FILTER (WHERE state = 'firing') AS fired_at,
       max(ts) + INTERVAL 30 SECOND AS ended, count(*) AS ticks
FROM alert_rows GROUP BY alert, severity, grp, active_since
""")

CONTROLLER_COUNT_PANEL_SQL = "WITH" + _GRID_SQL + """,
panel_end AS (SELECT (epoch_us(max(ts)) // 30000000) * 30000000 AS end_us FROM metric_points),
panel AS (
    SELECT g.labels, json_extract_string(g.labels, '$.pod') AS pod, g.ts, g.value,
           json_extract_string(g.labels, '$.strimzi_io_name') AS cluster
    FROM grid g, panel_end e
    WHERE g.metric = 'kafka_controller_kafkacontroller_activecontrollercount'
      AND epoch_us(g.ts) BETWEEN e.end_us - 21600000000 AND e.end_us
)
SELECT labels, pod, ts, value, sum(value) OVER (PARTITION BY ts, cluster) AS controllers FROM panel
"""

SCRAPE_HEALTH_SQL = "WITH" + _DISTINCT_POINTS_SQL + """
SELECT labels, json_extract_string(labels, '$.job') AS job, json_extract_string(labels, '$.pod') AS pod,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour,
       count(*) AS samples,
       count(*) FILTER (WHERE value = 1) AS up_samples,
       count(*) FILTER (WHERE value = 0) AS down_samples,
       count(*) - count(*) FILTER (WHERE value = 1) - count(*) FILTER (WHERE value = 0) AS other_samples,
       count(*) FILTER (WHERE value = 1) / 120.0 AS availability
FROM points WHERE metric = 'up'
GROUP BY 1, 2, 3, 4
"""

METRIC_DOWNSAMPLE_SQL = "WITH" + _DISTINCT_POINTS_SQL + """
SELECT metric, labels, make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS window_start,
       count(*) AS samples,
       count(*) FILTER (WHERE isnan(value)) AS nan_samples,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value,
       arg_max(value, ts) AS last_value
FROM points GROUP BY 1, 2, 3
"""

SERIES_CATALOG_SQL = "WITH" + _DISTINCT_POINTS_SQL + """,
gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY metric, labels ORDER BY ts)) AS gap_us
    FROM points
)
SELECT metric, labels, make_timestamp(epoch_us(min(ts))) AS first_ts,
       make_timestamp(epoch_us(max(ts))) AS last_ts, count(*) AS samples,
       count(*) FILTER (WHERE isnan(value)) AS nan_samples,
       coalesce(max(gap_us) / 1000000.0, 0.0) AS max_gap_seconds,
       CAST(len(json_keys(labels)) AS INTEGER) AS label_count
FROM gaps GROUP BY metric, labels
"""
