"""Plain-Python versions of the queries, row by row, for checking the Spark
results on small tables. Slow by design and written for clarity only."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?$")
MISSING = object()
UTC = dt.timezone.utc


def _reject_constant(name):
    raise ValueError(name)


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_messages(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def decode(value):
    """(problem, doc): problem is None when the body is a JSON object."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", doc
    return None, doc


def strict_number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def lenient_text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return ""


def lenient_double(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v)
    return 0.0


def parse_iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    bare = re.sub(r"(Z|\+00:00)$", "", text)
    return dt.datetime.fromisoformat(bare).replace(tzinfo=UTC)


def check(row, fields):
    problem, doc = decode(row["value"])
    if problem:
        return [problem], {}
    reasons, typed = [], {}
    for f in fields:
        v = doc.get(f, MISSING)
        if v is MISSING:
            reasons.append(f"missing:{f}")
            continue
        if f == "price":
            x = strict_number(v)
            if x is None:
                reasons.append(f"type:{f}")
            typed[f] = x
        else:
            if not isinstance(v, str):
                reasons.append(f"type:{f}")
            typed[f] = v
    return sorted(reasons), typed


ORDER_FIELDS = ["order_id", "product_id", "product_name", "category", "price",
                "timestamp", "customer_id", "customer_name", "customer_state"]
PRODUCT_FIELDS = ["id", "name", "category", "price", "color"]


def land_orders(log):
    best, count = {}, {}
    for r in distinct_messages(log):
        reasons, t = check(r, ORDER_FIELDS)
        if reasons:
            continue
        oid = t["order_id"]
        key = (r["timestamp"], r["partition"], r["offset"])
        count[oid] = count.get(oid, 0) + 1
        if oid not in best or key < best[oid][0]:
            best[oid] = (key, dict(t, event_ts=parse_iso(t["timestamp"]), arrival_ts=r["timestamp"],
                                   source_partition=r["partition"], source_offset=r["offset"]))
    return {oid: dict(v[1], deliveries=count[oid]) for oid, v in best.items()}


def rejects(log, fields):
    out = {}
    for r in distinct_messages(log):
        reasons, _ = check(r, fields)
        if reasons:
            out[(r["partition"], r["offset"])] = ",".join(reasons)
    return out


def product_versions(log):
    out = []
    for r in distinct_messages(log):
        reasons, t = check(r, PRODUCT_FIELDS)
        if not reasons:
            out.append(dict(t, arrival_ts=r["timestamp"], source_partition=r["partition"],
                            source_offset=r["offset"]))
    return out


def version_in_force(versions, pid, at):
    best = None
    for v in versions:
        if v["id"] == pid and v["arrival_ts"] <= at:
            k = (v["arrival_ts"], v["source_partition"], v["source_offset"])
            if best is None or k > best[0]:
                best = (k, v)
    return best[1] if best else None


def floor_ts(ts, seconds):
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    us = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=us - us % (seconds * 1_000_000))


def trend_windows(log):
    sums = {}
    for r in distinct_messages(log):
        problem, doc = decode(r["value"])
        if problem or any(f not in doc for f in ("timestamp", "category", "price")):
            continue
        k = (floor_ts(r["timestamp"], 600), lenient_text(doc["category"]))
        sums[k] = sums.get(k, 0.0) + lenient_double(doc["price"])
    return sums


def grid(points, step=30, lookback=300):
    """{(metric, labels, tick): (value, sample_ts)} by the definition."""
    series = {}
    for p in points:
        series.setdefault((p["metric"], p["labels"]), {})[p["ts"]] = p["value"]
    out = {}
    for key, samples in series.items():
        times = sorted(samples)
        for i, ts in enumerate(times):
            end = ts + dt.timedelta(seconds=lookback)
            if i + 1 < len(times):
                end = min(end, times[i + 1])
            t = floor_ts(ts, step)
            if t < ts:
                t += dt.timedelta(seconds=step)
            while t < end:
                out[(key[0], key[1], t)] = (samples[ts], ts)
                t += dt.timedelta(seconds=step)
    return out


def runs(ticks, step=30):
    """{tick: active_since} for a set of ticks."""
    out = {}
    for t in sorted(ticks):
        prev = t - dt.timedelta(seconds=step)
        out[t] = out[prev] if prev in out else t
    return out
