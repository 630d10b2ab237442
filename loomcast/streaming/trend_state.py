"""Kept state of the trend job: which messages were counted, and window totals.

Both live in Spark's state store, so a micro-batch reads nothing that an earlier one
wrote, and a restart goes on from the checkpoint.

* ``NewSales`` folds copies. Its state is the ranges of offsets seen in one block of one
  partition, a few numbers however many messages the block holds. It passes on
  the sales of new messages, already summed per window and category, so one busy
  window or category is spread over the blocks of its messages.
* ``WindowTotals`` adds these sums up, an hour of windows in one state entry, and publishes
  a window's totals when the clock passes its end, and again whenever a later message
  changes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from loomcast.functions.timebuckets import floor_time
from loomcast.operators.trends import WINDOW_SECONDS

# Offsets of a partition whose seen ranges share one state entry.
BLOCK = 65_536
# ``window`` is the start in seconds since 1970. A rejected message has its offset in
# ``rejected_offset``, which is null for sales, and passes through on its own.
SALES_SCHEMA = ("window long, category string, total_sales double, source_partition int, "
                "rejected_offset long, arrival_ts timestamp")
SALES = ["window", "category", "total_sales"]


def unseen(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the sorted, disjoint ranges firsts[i]..lasts[i]."""
    if not len(firsts):
        return np.ones(len(offsets), dtype=bool)
    place = np.searchsorted(firsts, offsets, side="right") - 1
    return (place < 0) | (offsets > lasts[np.maximum(place, 0)])


def add_to_ranges(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new offsets (distinct, in none of them) added; neighbours merge."""
    firsts, lasts = np.concatenate([firsts, offsets]), np.concatenate([lasts, offsets])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    gap = firsts[1:] > lasts[:-1] + 1
    return firsts[np.append(True, gap)], lasts[np.append(gap, True)]


class NewSales(StatefulProcessor):
    """Per partition and block of offsets: sales of the messages not seen before."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "firsts array<bigint>, lasts array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = self.seen.get() if self.seen.exists() else ([], [])
        firsts, lasts = (np.array(side, dtype=np.int64) for side in kept)
        for part in rows:
            part = part.drop_duplicates("source_offset")
            part = part[unseen(part["source_offset"].to_numpy(), firsts, lasts)]
            if part.empty:
                continue
            firsts, lasts = add_to_ranges(part["source_offset"].to_numpy(), firsts, lasts)
            sales = _summed(part[part["accepted"]].rename(columns={"price": "total_sales"})[SALES])
            rejected = part.loc[~part["accepted"], ["window", "source_partition", "source_offset", "arrival_ts"]] \
                .rename(columns={"source_offset": "rejected_offset"})
            for found in (sales, rejected):
                if len(found):
                    yield _shaped(found)
        self.seen.update((firsts.tolist(), lasts.tolist()))


class WindowTotals(StatefulProcessor):
    """Per hour: totals of its windows and categories. A window's totals are published when
    the clock passes its end; those that change later, with the batch that changes them.

    The hour has one timer, ``due``, at the end of its first open window (-1 for none).
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.hour = handle.getValueState(
            "hour", "window array<bigint>, category array<string>, total_sales array<double>, due long")

    def _read(self) -> tuple[pd.DataFrame, int]:
        window, category, total, due = self.hour.get() if self.hour.exists() else ([], [], [], -1)
        return pd.DataFrame({"window": np.array(window, dtype=np.int64), "category": np.array(category, dtype=object),
                             "total_sales": np.array(total, dtype=np.float64)}), due

    def _write(self, totals: pd.DataFrame, due: int) -> None:
        self.hour.update((*(totals[name].tolist() for name in SALES), due))

    def _next_timer(self, totals: pd.DataFrame, now: int, due: int) -> int:
        """Move the timer to the end of the first window that is still open."""
        last = _last_moment(totals["window"])
        first = int(last[last >= now].min()) if (last >= now).any() else -1
        if first != due:
            if due >= now:
                self.handle.deleteTimer(due)
            if first >= 0:
                self.handle.registerTimer(first)
        return first

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[1] >= 0:
            yield from (_shaped(part) for part in rows)
            return
        new = _summed(pd.concat([part[SALES] for part in rows]))
        stored, due = self._read()
        totals, now = _summed(pd.concat([stored, new])), timerValues.getCurrentWatermarkInMs()
        # A timer that is due fires after these rows and publishes the windows from its own on.
        fires = 0 <= due < now
        self._write(totals, due if fires else self._next_timer(totals, now, due))
        late = new.loc[_last_moment(new["window"]) < (due if fires else now), ["window", "category"]]
        if len(late):
            yield _shaped(totals.merge(late))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        (totals, due), now = self._read(), timerValues.getCurrentWatermarkInMs()
        last = _last_moment(totals["window"])
        self._write(totals, self._next_timer(totals, now, due))
        yield _shaped(totals[(last >= due) & (last < now)])


def _last_moment(window: pd.Series) -> pd.Series:
    """The last millisecond of each window: a timer fires when the clock is past its time."""
    return (window + WINDOW_SECONDS) * 1000 - 1


def _summed(sales: pd.DataFrame) -> pd.DataFrame:
    """One row per window and category. NumPy adds up, as pandas would leave out NaN."""
    group = sales.groupby(["window", "category"], sort=False).ngroup()
    sums = np.bincount(group, weights=sales["total_sales"])
    return sales[["window", "category"]].drop_duplicates().assign(total_sales=sums)


def _shaped(rows: pd.DataFrame) -> pd.DataFrame:
    """The columns of ``SALES_SCHEMA``, filled where ``rows`` has none."""
    return pd.DataFrame({
        "window": rows["window"],
        "category": rows.get("category", pd.Series("", rows.index)),
        "total_sales": rows.get("total_sales", pd.Series(np.nan, rows.index)),
        "source_partition": rows.get("source_partition", pd.Series(pd.NA, rows.index)).astype("Int32"),
        "rejected_offset": rows.get("rejected_offset", pd.Series(pd.NA, rows.index)).astype("Int64"),
        "arrival_ts": rows.get("arrival_ts", pd.Series(pd.NaT, rows.index, dtype="datetime64[ns]")),
    })


def closed_totals(orders: DataFrame) -> DataFrame:
    """Totals of windows that close or change, and newly rejected messages, from a stream of
    orders and heartbeats; the clock is the latest arrival of either."""
    clocked = orders.withWatermark("arrival_ts", "0 seconds")
    # A plain copy of the arrival isn't checked against the clock, so no order is dropped as late.
    arrival = F.timestamp_micros(F.unix_micros("arrival_ts"))
    # A condition on the heartbeat alone would be pushed below the clock, which then misses it.
    is_message = F.greatest(F.col("heartbeat").cast("int"), F.col("arrival_ts").isNull().cast("int")) == 0
    messages = clocked.where(is_message).select(
        "source_partition", "source_offset", arrival.alias("arrival_ts"), "accepted", "category", "price",
        F.floor(F.col("source_offset") / BLOCK).alias("block"))\
        .withColumn("window", F.unix_seconds(floor_time("arrival_ts", WINDOW_SECONDS)))
    sales = messages.groupBy("source_partition", "block").transformWithStateInPandas(
        NewSales(), SALES_SCHEMA, "append", "eventTime")
    block = F.coalesce(F.floor(F.col("rejected_offset") / BLOCK), F.lit(-1))
    hour = F.floor(F.col("window") / 3600)
    return sales.withColumns({"hour": hour, "rejected_block": block}).groupBy("hour", "rejected_block").transformWithStateInPandas(
        WindowTotals(), SALES_SCHEMA, "append", "eventTime")
