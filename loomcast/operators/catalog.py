"""Product catalogue lookups: which product version was in force when.

Product versions are the valid product messages. Version i of an id is in
force from its arrival until the next version of that id arrives (ordered by
envelope timestamp, partition, offset). A lookup is an as-of match: the
latest version of the product that arrived at or before the row's instant.

It is computed without pairing rows: rows to enrich and versions are put in
one frame, ordered by time within (product id, time bucket), and a running
maximum of the version carries the one in force to every later row; the
version in force at a bucket's start comes from a one-row-per-bucket table.
A product with a third of all orders is thus spread over its time buckets,
and the work is linear in rows, however many versions a product has.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loomcast.functions import json_fields as J
from loomcast.functions.timebuckets import floor_time
from loomcast.operators.ordered import prefix_max

# Time bucket of the as-of scan: rows of one product in one bucket are ordered
# in one task, so the bucket bounds the largest sort a hot product causes.
AS_OF_BUCKET_SECONDS = 900
ORDER_JSON_FIELDS = ["order_id", "product_id", "product_name", "category", "price",
                     "timestamp", "customer_id", "customer_name", "customer_state"]
PRODUCT_JSON_FIELDS = ["id", "name", "category", "price", "color"]
PURCHASE_COLUMNS = ["order_id", "product_id", "timestamp", "customer_id", "customer_name", "customer_state"]


def as_of_versions(left: DataFrame, key: str, at: str, versions: DataFrame,
                   bucket_seconds: int = AS_OF_BUCKET_SECONDS) -> DataFrame:
    """Add the catalogue columns of the version of ``left[key]`` in force at
    ``left[at]`` (``versions`` as from ``records.product_versions``), and
    ``matched``; catalogue columns are NULL when there is none."""
    names = ["name", "category", "price", "color"]
    version = F.struct(F.col("arrival_ts").alias("_ts"), F.col("source_partition").alias("_p"),
                       F.col("source_offset").alias("_o"), *[F.col(c) for c in names])
    version_type = versions.select(version.alias("v")).schema["v"].dataType
    row = F.struct(*[F.col(c) for c in left.columns])
    row_type = left.select(row.alias("r")).schema["r"].dataType
    # Versions sort before rows to enrich at the same instant (kind 0 < 1),
    # so a version arriving exactly then is already in force. Rows without a
    # key or an instant (kind 2) can match nothing; they keep their place in
    # the scan under a key of their own hash, which spreads them over tasks,
    # and their result is forced to no match.
    unmatchable = F.col(key).isNull() | F.col(at).isNull()
    kind = F.when(unmatchable, F.lit(2)).otherwise(F.lit(1))
    scan_key = F.when(unmatchable, F.concat(F.lit("\u0000"), F.xxhash64(row).cast("string"))) \
        .otherwise(F.col(key).cast("string"))
    scan_at = F.coalesce(F.col(at), F.timestamp_micros(F.lit(0)))
    tagged = left.select(row.alias("_row"), scan_key.alias("_key"), scan_at.alias("_at"), kind.alias("_kind"),
                         F.lit(None).cast(version_type).alias("_version"))
    marks = versions.select(F.lit(None).cast(row_type).alias("_row"), F.col("id").alias("_key"),
                            F.col("arrival_ts").alias("_at"), F.lit(0).alias("_kind"),
                            version.alias("_version"))
    both = tagged.unionByName(marks).withColumn("_bucket", floor_time("_at", bucket_seconds))
    scanned = prefix_max(both, ["_key"], ["_at", "_kind"], "_version", "_bucket", "_in_force")
    found = scanned.filter(F.col("_kind") > 0).select(
        "_row.*", F.when(F.col("_kind") == 1, F.col("_in_force")).alias("_in_force"))
    return found.select(
        *left.columns, F.col("_in_force").isNotNull().alias("matched"),
        *[F.col(f"_in_force.{c}").alias(f"catalog_{c}") for c in names])


def orders_with_catalog(orders: DataFrame, versions: DataFrame) -> DataFrame:
    base = orders.select("order_id", "product_id", "arrival_ts", "price", "category")
    joined = as_of_versions(base, "product_id", "arrival_ts", versions)
    return joined.select("order_id", "product_id", "arrival_ts", "price", "category",
                         "matched",
                         "catalog_name", "catalog_category", "catalog_price", "catalog_color")


def price_mismatch(enriched: DataFrame, tolerance: float = 0.005) -> DataFrame:
    diff = F.col("price") - F.col("catalog_price")
    return enriched.filter(F.col("matched") & (F.abs(diff) >= tolerance)).select(
        "order_id", "product_id", F.col("price").alias("order_price"), "catalog_price",
        diff.alias("difference"),
        F.when(F.col("catalog_price") != 0, F.col("price") / F.col("catalog_price")).alias("ratio"))


def orphan_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders whose product is unknown, or first published after the order."""
    first_seen = versions.groupBy("id").agg(F.min("arrival_ts").alias("product_first_seen"))
    joined = orders.select("order_id", "product_id", "arrival_ts").join(
        first_seen, on=F.col("product_id") == F.col("id"), how="left")
    reason = (F.when(F.col("product_first_seen").isNull(), F.lit("unknown_product"))
              .when(F.col("product_first_seen") > F.col("arrival_ts"), F.lit("published_later")))
    return joined.select("order_id", "product_id", "arrival_ts", reason.alias("reason"),
                         "product_first_seen").filter(F.col("reason").isNotNull())


@F.pandas_udf(StringType())
def _order_json(order_id: pd.Series, product_id: pd.Series, product_name: pd.Series,
                category: pd.Series, price: pd.Series, timestamp: pd.Series, customer_id: pd.Series,
                customer_name: pd.Series, customer_state: pd.Series) -> pd.Series:
    cols = [order_id, product_id, product_name, category, price, timestamp,
            customer_id, customer_name, customer_state]
    return pd.Series([json.dumps(dict(zip(ORDER_JSON_FIELDS, row))) for row in zip(*cols)])


@F.pandas_udf(StringType())
def _product_json(pid: pd.Series, name: pd.Series, category: pd.Series, price: pd.Series,
                  color: pd.Series) -> pd.Series:
    cols = [pid, name, category, price, color]
    return pd.Series([json.dumps(dict(zip(PRODUCT_JSON_FIELDS, row))) for row in zip(*cols)])


def product_json(df: DataFrame) -> DataFrame:
    """The Product record as JSON text: fields in order, ', ' and ': '
    separators, non-ASCII as \\u escapes, price in shortest round-trip form."""
    return df.withColumn("value", _product_json(*[F.col(c) for c in PRODUCT_JSON_FIELDS]))


def purchase_checks(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct purchases with the version in force at purchase time and the
    sorted list of reasons that block publishing."""
    distinct = purchases.select(*PURCHASE_COLUMNS).distinct()
    timed = distinct.withColumn("purchase_ts", J.parse_utc_iso("timestamp"))
    joined = as_of_versions(timed, "product_id", "purchase_ts", versions)
    nulls = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in PURCHASE_COLUMNS]
    bad_ts = F.when(F.col("timestamp").isNotNull() & F.col("purchase_ts").isNull(), F.lit("bad_timestamp"))
    no_product = F.when(F.col("product_id").isNotNull() & F.col("purchase_ts").isNotNull()
                        & ~F.col("matched"), F.lit("no_product"))
    reasons = F.array_sort(F.array_compact(F.array(*nulls, bad_ts, no_product)))
    return joined.withColumn("reasons", reasons)


def purchase_rejects(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0).select(
        *PURCHASE_COLUMNS, F.array_join("reasons", ",").alias("reasons"))


def published_orders(checked: DataFrame) -> DataFrame:
    """Full Order records for publishable purchases, as JSON text."""
    ok = checked.filter(F.size("reasons") == 0)
    record = ok.select("order_id", "product_id", F.col("catalog_name").alias("product_name"),
                       F.col("catalog_category").alias("category"), F.col("catalog_price").alias("price"),
                       "timestamp", "customer_id", "customer_name", "customer_state")
    return record.select("order_id", "timestamp",
                         _order_json(*[F.col(c) for c in ORDER_JSON_FIELDS]).alias("value"))
