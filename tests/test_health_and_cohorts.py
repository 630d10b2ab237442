"""Producer-health summary and purchase cohorts against row-by-row versions
on the table copy with odd rows."""

import datetime as dt
import math
from collections import defaultdict

from loomcast.operators import records, sales
from loomcast.sources.messages import read_log, table_path

from brute import ORDER_FIELDS, PRODUCT_FIELDS, check, distinct_messages, land_orders, load
from conftest import data_dir

FOLDER = "odd"


def _day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def test_quarantine_summary_counts_each_reason_per_day(spark):
    base = data_dir(FOLDER)
    logs = {"orders": ("order_messages", ORDER_FIELDS, records.ORDER_FIELDS),
            "products": ("product_messages", PRODUCT_FIELDS, records.PRODUCT_FIELDS)}
    want = {}
    for name, (table, fields, _) in logs.items():
        totals, failed = defaultdict(int), defaultdict(int)
        for r in distinct_messages(load(table_path(base, table))):
            day = _day(r["timestamp"])
            totals[day] += 1
            reasons, _ = check(r, fields)
            for reason in reasons:
                failed[(day, reason)] += 1
        for (day, reason), n in failed.items():
            want[(day, name, reason)] = (n, totals[day])
    checked = {name: records.check_messages(read_log(spark, table_path(base, table)), fields)
               for name, (table, _, fields) in logs.items()}
    rows = records.quarantine_summary(checked).collect()
    got = {(r["day"], r["log"], r["reason"]): (r["rejected"], r["messages"]) for r in rows}
    assert got == want
    assert want, "the odd table copy holds invalid messages"
    for r in rows:
        assert math.isclose(r["share"], r["rejected"] / r["messages"])


def test_customer_cohorts_follow_first_purchase(spark):
    path = table_path(data_dir(FOLDER), "order_messages")
    per_day = defaultdict(int)
    for o in land_orders(load(path)).values():
        if o["event_ts"] is not None:
            per_day[(o["customer_id"], o["event_ts"].date())] += 1
    first = {}
    for (c, d) in per_day:
        first[c] = min(first.get(c, d), d)
    cohort_size, last_week, back = defaultdict(set), defaultdict(int), defaultdict(set)
    for (c, d), n in per_day.items():
        month = first[c].replace(day=1)
        week = (d - first[c]).days // 7
        cohort_size[month].add(c)
        last_week[month] = max(last_week[month], week)
        if d > first[c] or n > 1:
            back[(month, week)].add(c)
    want = {}
    for month, members in cohort_size.items():
        for week in range(last_week[month] + 1):
            want[(month, week)] = (len(members), len(back[(month, week)]))
    landed = records.land_orders(read_log(spark, path))
    rows = sales.customer_cohorts(landed).collect()
    got = {(r["cohort_month"], r["weeks_since_first"]): (r["cohort_customers"], r["returning_customers"])
           for r in rows}
    assert got == want
    for r in rows:
        assert math.isclose(r["repeat_rate"], r["returning_customers"] / r["cohort_customers"])
