"""Writing result tables so that re-runs are idempotent.

Three patterns, all plain parquet:

* Day-partitioned tables are written with dynamic partition overwrite: a run
  replaces exactly the days it carries and leaves other days alone.
* Tables rewritten from their own contents (retention, compaction, merges)
  are published as a new numbered version folder. Readers take the newest one
  that holds Spark's success marker, which is written last, so they keep reading
  a complete version while the next one is written. This needs no rename and
  works on any file system or object store that Spark can reach. Older versions
  stay until an operator removes them.
* Tables that lose or replace whole days keep a list of their live day folders, with
  versions like the above. A day is dropped by leaving it out of the next list.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LIST_SCHEMA = "day string, folder string, schema string"


def write_days(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Replace the day partitions present in ``df`` under ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Numbers of the version folders, and whether each was written to its end."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return {int(n[2:]): files.exists(hadoop.Path(f"{root}/{n}/_SUCCESS")) for n in names if re.fullmatch(r"v=\d+", n)}


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None before the first."""
    complete = [n for n, done in _versions(spark, root).items() if done]
    return f"{root}/v={max(complete)}" if complete else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root``, or None before its first version."""
    folder = current_version(spark, root)
    return None if folder is None else spark.read.parquet(folder)


def read_existing(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``, which must exist."""
    table = read_current(spark, root)
    if table is None:
        raise FileNotFoundError(f"no complete table version under {root}")
    return table


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder.

    ``df`` may read the current version: the new version goes to a fresh
    folder, so no file is read and overwritten by the same job.
    """
    folder = f"{root}/v={max(_versions(df.sparkSession, root), default=0) + 1}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(folder)
    return folder


def store_days(df: DataFrame, root: str, time_col: str, gone: Iterable[str] = ()) -> None:
    """Replace the UTC days (of ``time_col``) that ``df`` holds in the table at ``root``,
    and take the days ``gone`` out of it."""
    store_parts(df, root, F.date_format(time_col, "yyyy-MM-dd"), gone)


def store_parts(df: DataFrame, root: str, part: Column, gone: Iterable[str] = ()) -> None:
    """The same for a table cut by any text, such as a bucket's name, in place of days.

    New files go to a fresh folder. The table is the list of its live folders, written
    last as a small version of its own, so that readers see a change wholly or not at
    all and no other part is rewritten.
    """
    spark = df.sparkSession
    folder = f"{root}/data/{uuid.uuid4().hex}"
    df.withColumn("_day", part).write.partitionBy("_day").parquet(folder)
    new = _day_folders(spark, folder)
    live = {day: path for day, path in live_days(spark, root).items() if day not in {*gone, *new}}
    live.update({day: f"{folder}/_day={day}" for day in new})
    rows = [(day, path, df.schema.json()) for day, path in sorted(live.items())] or [(None, None, df.schema.json())]
    publish_version(spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), f"{root}/days")


def _day_folders(spark: SparkSession, folder: str) -> list[str]:
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    names = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return [n.split("=", 1)[1] for n in names if n.startswith("_day=")]


def live_days(spark: SparkSession, root: str) -> dict[str, str]:
    """Live days of the table at ``root``, as text, and the folder of each."""
    listed = read_current(spark, f"{root}/days")
    return {} if listed is None else {r.day: r.folder for r in listed.where("day is not null").collect()}


def read_days(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """The table at ``root``, or only some of its days."""
    schema = StructType.fromJson(json.loads(read_existing(spark, f"{root}/days").first().schema))
    chosen = [path for day, path in live_days(spark, root).items() if days is None or day in days]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def expire_before(spark: SparkSession, root: str, time_col: str, cut: dt.datetime) -> None:
    """Take rows before ``cut`` (UTC) out of the table at ``root``. Days that end before it
    leave the list unread; only the day that holds ``cut`` is written again."""
    day = cut.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
    live = live_days(spark, root)
    expired = [d for d in live if d < day]
    whole = cut.astimezone(dt.timezone.utc).time() == dt.time()
    if not expired and (whole or day not in live):
        return
    rest = read_days(spark, root, [] if whole else [day])
    store_days(rest.where(F.col(time_col) >= F.lit(cut)), root, time_col, gone=[*expired, *([] if whole else [day])])


def folders_to_free(spark: SparkSession, root: str) -> list[str]:
    """Day folders that the table at ``root`` no longer lists. Their space can be freed once
    no reader of an older list is left; the library itself deletes nothing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{root}/data/*/_day=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    live = {p.rsplit("/data/", 1)[1] for p in live_days(spark, root).values()}
    paths = [str(f.getPath()) for f in found]
    return sorted(p for p in paths if p.rsplit("/data/", 1)[1] not in live)
