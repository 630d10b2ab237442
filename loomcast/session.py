"""Session settings the operators rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that change results, not only speed: days and windows are UTC, and a
# JSON object that repeats a field keeps its last value.
SEMANTIC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Runtime re-planning: coalesce small shuffles, split skewed join partitions and
# turn a join into a broadcast only after the measured side proves small. The
# planner's own broadcast choice is off, because it rests on size estimates
# (file sizes before filters, joins and aggregates), not on measured sizes.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every operator of the library assumes, and make
    sure ``checkpoint()`` has a reliable folder to write to."""
    for key, value in {**SEMANTIC_CONF, **ADAPTIVE_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark


def get_session(app_name: str = "loomcast", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with the library's settings.

    On a cluster the master and checkpoint folder come from the submit
    configuration; locally they default to all cores and a fresh temporary
    folder.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    elif not os.environ.get("SPARK_MASTER") and not os.environ.get("MASTER"):
        builder = builder.master("local[*]")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SEMANTIC_CONF, **ADAPTIVE_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it; only when it is unset
    (local runs and tests) a fresh temporary folder is taken and recorded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="loomcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root
