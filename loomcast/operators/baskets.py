"""Products bought together in the shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of a basket that one task pairs; larger baskets are split.
TILE = 500

BOUGHT_TOGETHER_SQL = """
WITH rows AS (SELECT DISTINCT basket_id, product_id FROM shop_sales WHERE product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM rows GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS baskets
    FROM rows a JOIN rows b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id) AS rank FROM pairs
)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.partner_id, r.baskets, r.baskets / h.n AS confidence,
       r.baskets * (SELECT count(DISTINCT basket_id) FROM rows) / (h.n * p.n) AS lift
FROM ranked r JOIN held h ON r.product_id = h.product_id JOIN held p ON r.partner_id = p.product_id
WHERE r.rank <= 10
"""


def basket_products(sales: DataFrame) -> DataFrame:
    """Distinct products of every basket."""
    return sales.where(F.col("product_id").isNotNull()).select("basket_id", "product_id").distinct()


def shared_baskets(rows: DataFrame) -> DataFrame:
    """Every two products (``low`` < ``high``) that share a basket, and in how many.

    The products of a basket are dealt into tiles, and each two tiles are paired apart,
    so that no task pairs a whole large basket. Counts are combined before the shuffle.
    """
    tiles = rows.groupBy("basket_id").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"), F.count(F.lit(1)).alias("n"))
    dealt = rows.join(tiles.where("n > 1").drop("n"), "basket_id").withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    low = dealt.select("basket_id", F.col("own").alias("i"), other.alias("j"), F.col("product_id").alias("low"))
    high = dealt.select("basket_id", other.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("high"))
    return (low.join(high, ["basket_id", "i", "j"]).where("low < high")
            .groupBy("low", "high").agg(F.count(F.lit(1)).alias("baskets")))


def bought_together(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` partners of every product by shared baskets, equal ones by id.

    ``confidence`` is the share of the product's baskets that hold the partner, and
    ``lift`` divides it by the partner's share of all baskets. Copies of a sale and a
    product repeated in a basket count once.
    """
    rows = basket_products(sales).checkpoint()
    pairs = shared_baskets(rows)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("partner_id"), "baskets"),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("partner_id"), "baskets"))).alias("p")).select("p.*")
    # Tasks drop what can't be among the top before rows of a product meet.
    place = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "partner_id")
    ranked = both.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    held = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    partner = held.select(F.col("product_id").alias("partner_id"), F.col("n").alias("partner_n"))
    total = rows.select("basket_id").distinct().count()
    return ranked.join(held, "product_id").join(partner, "partner_id").select(
        "product_id", F.col("rank").cast("int").alias("rank"), "partner_id", "baskets",
        (F.col("baskets") / F.col("n")).alias("confidence"),
        # One product of the counts, so that a pair has the same lift in both directions.
        (F.col("baskets") * F.lit(float(total)) / (F.col("n") * F.col("partner_n"))).alias("lift"))
