"""Epoch-aligned time buckets and instant text formats as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def ceil_time(ts: Column | str, seconds: int) -> Column:
    """First epoch-aligned multiple of ``seconds`` at or after ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    step = F.lit(seconds * MICROS)
    rem = F.pmod(micros, step)
    return F.timestamp_micros(F.when(rem == 0, micros).otherwise(micros - rem + step))


def shift(ts: Column | str, seconds: float) -> Column:
    """``ts`` moved by a whole number of microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS))))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond, as double."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def utc_z_text(ts: Column | str) -> Column:
    """Instant text in UTC ending in Z, e.g. 2025-03-03T08:20:00Z.

    The fraction is written in groups of three digits and left out when zero.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(full, r"\.000000$|000$", ""), F.lit("Z"))
