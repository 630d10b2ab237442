"""The hourly order forecast on held-out weeks."""

import datetime as dt
from collections import Counter

import pytest

from loomcast.operators import forecast
from loomcast.plans import jobs

from conftest import data_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("cut_off", [dt.datetime(2025, 3, 24, tzinfo=UTC), dt.datetime(2025, 3, 20, 5, tzinfo=UTC)])
def test_forecast_beats_repeating_last_week(spark, cut_off, folder):
    base, hour = data_dir(folder), dt.timedelta(hours=1)
    sold = Counter()
    for r in jobs.landed_orders(spark, base).select("category", "arrival_ts").collect():
        at = r.arrival_ts.astimezone(UTC) if r.arrival_ts.tzinfo else r.arrival_ts.replace(tzinfo=UTC)
        sold[r.category, (at - cut_off) // hour] += 1
    found = {(r.category, (r.hour.replace(tzinfo=UTC) - cut_off) // hour): r.orders_forecast
             for r in jobs.forecast_orders(spark, base, cut_off).collect()}
    assert set(found) == {(c, i) for c in {c for c, i in sold if i < 0} for i in range(168)}
    assert all(0 <= x < float("inf") for x in found.values())
    error = sum(abs(x - sold[key]) for key, x in found.items())
    plain = sum(abs(sold[c, i - 168] - sold[c, i]) for c, i in found)
    print(folder, "share of the plain forecast's error:", error / plain)
    assert error <= 0.95 * plain


def test_later_orders_change_nothing_and_few_weeks_do(spark):
    cut = forecast.DEFAULT_CUT_OFF
    rows = [("a", cut - dt.timedelta(hours=i)) for i in range(1, 400)]
    frame = lambda r: spark.createDataFrame(r, "category string, arrival_ts timestamp")
    read = lambda df: sorted((r.category, r.hour, r.orders_forecast) for r in df.collect())
    first = read(forecast.order_forecast(frame(rows)))
    assert first == read(forecast.order_forecast(frame(rows + [("b", cut), ("a", cut + dt.timedelta(hours=5))])))
    assert len(first) == 168 and sum(x for _, _, x in first) == pytest.approx(168)
    assert forecast.order_forecast(frame([])).count() == 0
