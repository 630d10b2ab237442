"""Sales reports over landed orders (one row per order id, typed fields).

Orders without a readable event time are left out of every report that is
keyed by day or hour of the order's own time. All distinct counts shuffle on
(group, customer) first, so a large group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14               # about 0.8 % standard error; 16 KiB per group
EXACT_DISTINCT_LIMIT = 100  # estimates at or below this are replaced by exact counts
EXACT_CHECK_CEILING = 150   # groups estimated up to here get an exact recount
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
HEAVY_SHARE = 0.01
HEAVY_CUTOFF = 0.0095       # between the 0.9 % floor and 1 % target, above the sketch error
HEAVY_TRACKED = 16_384      # items tracked by the frequent-items sketch; error about 3.5 / 16,384 of N
HEAVY_MAX_ITEMS = 256       # more than 1 / 0.009 items can never pass the cutoff


def dated(orders: DataFrame) -> DataFrame:
    """Orders with a readable event time and its UTC date as ``day``."""
    return orders.filter(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))


def daily_sales(orders: DataFrame, by: str) -> DataFrame:
    """Orders, revenue and distinct customers per day and ``by``."""
    return dated(orders).groupBy("day", by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def daily_category_sales(orders: DataFrame) -> DataFrame:
    agg = daily_sales(orders, "category")
    return agg.select("day", "category", "orders", "revenue", "customers",
                      (F.col("revenue") / F.col("orders")).alias("avg_price"))


def sales_by_state(orders: DataFrame) -> DataFrame:
    return daily_sales(orders, "customer_state").select(
        "day", "customer_state", "orders", "revenue", "customers")


def product_popularity(orders: DataFrame) -> DataFrame:
    """Per day and product: orders, revenue, buyers, latest name, day share."""
    d = dated(orders)
    per_product = d.groupBy("day", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"),
        F.max(F.struct("arrival_ts", "order_id", "product_name")).alias("latest"),
    )
    per_day = d.groupBy("day").agg(F.count(F.lit(1)).alias("day_orders"))
    joined = per_product.join(per_day, on="day", how="inner")
    return joined.select("day", "product_id", F.col("latest.product_name").alias("product_name"),
                         "orders", "revenue", "buyers",
                         (F.col("orders") / F.col("day_orders")).alias("share"))


def top_products_per_category(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most ordered products per day and category.

    The rank filter is pushed into a per-task group limit before the shuffle,
    so each task forwards at most ``top`` rows per (day, category).
    """
    per_product = dated(orders).groupBy("day", "category", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    w = Window.partitionBy("day", "category").orderBy(
        F.col("orders").desc(), F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "day", "category", F.col("rank").cast("int").alias("rank"), "product_id", "orders", "revenue")


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Buying customers per day and how many had bought on an earlier day."""
    days = dated(orders).select("customer_id", "day").distinct()
    first = days.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    marked = days.join(first, on="customer_id", how="inner")
    agg = marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("first_day") < F.col("day"), 1)).alias("returning"))
    return agg.select("day", "customers", "returning",
                      (F.col("customers") - F.col("returning")).alias("new_customers"),
                      (F.col("returning") / F.col("customers")).alias("returning_share"))


def hourly_order_profile(orders: DataFrame) -> DataFrame:
    """Orders and revenue per category and UTC hour of day, with the hour's
    share of the category's orders."""
    per_hour = dated(orders).groupBy("category", F.hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    per_category = Window.partitionBy("category")
    return per_hour.select("category", F.col("hour").cast("int").alias("hour"), "orders", "revenue",
                           (F.col("orders") / F.sum("orders").over(per_category)).alias("share"))


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per day and category from HLL sketches.

    Small groups (estimate at most ``EXACT_CHECK_CEILING``) are recounted
    exactly from their distinct (group, customer) pairs, so small dashboards
    show exact numbers; the recount only touches those small groups.
    """
    d = dated(orders).select("day", "category", "customer_id")
    sketched = d.groupBy("day", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("estimate"))
    small = sketched.filter(F.col("estimate") <= EXACT_CHECK_CEILING).select("day", "category")
    exact = (d.join(small, on=["day", "category"], how="left_semi")
             .groupBy("day", "category").agg(F.count_distinct("customer_id").alias("exact")))
    joined = sketched.join(exact, on=["day", "category"], how="left")
    value = F.when(F.col("exact").isNotNull() & (F.col("exact") <= EXACT_DISTINCT_LIMIT), F.col("exact")) \
        .otherwise(F.col("estimate"))
    return joined.select("day", "category", value.cast("double").alias("customers_estimate"))


def approx_price_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per day and category."""
    agg = dated(orders).groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("day", "category", "orders",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_products(orders: DataFrame) -> DataFrame:
    """Products holding at least 1 % of a day's orders, from a frequent-items
    sketch per day (bounded memory whatever the number of products).

    The sketch's count error is at most about 3.5 / ``HEAVY_TRACKED`` of the
    day's orders, well inside the gap between the 0.9 % floor, the 1 % target
    and the ``HEAVY_CUTOFF`` used to list a product.
    """
    sketch = F.expr(f"approx_top_k(product_id, {HEAVY_MAX_ITEMS}, {HEAVY_TRACKED})")
    per_day = dated(orders).groupBy("day").agg(sketch.alias("top"), F.count(F.lit(1)).alias("day_orders"))
    items = per_day.select("day", "day_orders", F.explode("top").alias("t"))
    listed = items.select("day", F.col("t.item").alias("product_id"),
                          F.col("t.count").cast("double").alias("orders_estimate"), "day_orders")
    return listed.filter(F.col("orders_estimate") >= F.lit(HEAVY_CUTOFF) * F.col("day_orders"))


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Day x category x state with subtotals per day and category, per day and
    overall, named by level."""
    agg = dated(orders).rollup("day", "category", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, "day_category_state").when(F.col("gid") == 1, "day_category")
             .when(F.col("gid") == 3, "day").otherwise("all"))
    return agg.select(level.alias("level"), "day", "category", "customer_state",
                      "orders", "revenue", "customers")


def customer_history(orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend, first and last arrival, latest name and
    state, and number of distinct states."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("spend"),
        F.min("arrival_ts").alias("first_order"),
        F.max("arrival_ts").alias("last_order"),
        F.max(F.struct("arrival_ts", "order_id", "customer_name", "customer_state")).alias("latest"),
    )
    states = (orders.select("customer_id", "customer_state").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("states")))
    joined = per_customer.join(states, on="customer_id", how="inner")
    return joined.select("customer_id", "orders", "spend", "first_order", "last_order",
                         F.col("latest.customer_name").alias("last_name"),
                         F.col("latest.customer_state").alias("last_state"), "states")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many come back, week by
    week after their first order.

    A customer's cohort is the UTC month of their first dated order. Week
    ``w`` covers days ``7w`` to ``7w + 6`` after the first order's day; a
    customer returns in week ``w`` with any order after the first one in
    those days (a second order on the first day counts for week 0). Every
    week from 0 to the last week with orders of the cohort is listed, with
    zero when nobody returned.

    Orders are first folded to one row per customer and day, so a customer
    with a huge number of orders weighs as many rows as days they bought on.
    """
    per_day = dated(orders).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    marked = per_day.join(first, on="customer_id", how="inner").select(
        "customer_id", F.trunc("first_day", "month").cast("date").alias("cohort_month"),
        F.floor(F.datediff("day", "first_day") / 7).cast("int").alias("weeks_since_first"),
        ((F.col("day") > F.col("first_day")) | (F.col("n") > 1)).alias("returned"))
    sizes = marked.groupBy("cohort_month").agg(
        F.count_distinct("customer_id").alias("cohort_customers"),
        F.max("weeks_since_first").alias("last_week"))
    weeks = sizes.select("cohort_month", "cohort_customers",
                         F.explode(F.sequence(F.lit(0), F.col("last_week"))).alias("weeks_since_first"))
    back = (marked.filter("returned").groupBy("cohort_month", "weeks_since_first")
            .agg(F.count_distinct("customer_id").alias("returning_customers")))
    joined = weeks.join(back, on=["cohort_month", "weeks_since_first"], how="left")
    returning = F.coalesce(F.col("returning_customers"), F.lit(0)).cast("long")
    return joined.select("cohort_month", F.col("weeks_since_first").cast("int").alias("weeks_since_first"),
                         "cohort_customers", returning.alias("returning_customers"),
                         (returning / F.col("cohort_customers")).alias("repeat_rate"))
