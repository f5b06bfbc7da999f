"""Products bought in the same transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.sources.workspace import run_folder, write_parquet

#: Products of a basket that one task pairs with each other; larger baskets are dealt to several tasks.
PART_PRODUCTS = 500


def basket_products(clean: DataFrame) -> DataFrame:
    """Each product name once per transaction that bought some of it."""
    bought = clean.where("transactionId IS NOT NULL AND v2ProductName IS NOT NULL AND productQuantity > 0")
    return bought.select(F.col("transactionId").alias("basket"), F.col("v2ProductName").alias("product")).distinct()


def _pairs(items: DataFrame, part_products: int) -> DataFrame:
    """Every pair of different products of a basket once, the smaller name first.

    A large basket's products are dealt into parts by their hash, and each two parts meet under a key of
    their own, so no task pairs more than two parts of a basket.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / part_products).cast("int").alias("parts"))
    large = items.join(sizes.where("parts > 1"), "basket")
    part = F.pmod(F.xxhash64("product"), F.col("parts")).cast("int")
    met = large.select("basket", "product", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = met.select("basket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "product", "part")
    whole = items.join(sizes.where("parts = 1"), "basket", "left_semi").select(
        "basket", F.lit(0).alias("low"), F.lit(0).alias("high"), "product", F.lit(0).alias("part")
    )
    keyed, keys = whole.union(dealt), ["basket", "low", "high"]
    both = keyed.withColumnsRenamed({"product": "product_a", "part": "part_a"}).join(
        keyed.withColumnsRenamed({"product": "product_b", "part": "part_b"}), keys
    )
    # Two products of one part meet under that part's own key only.
    return both.where("product_a < product_b AND (low = high OR part_a <> part_b)").select("product_a", "product_b")


def products_bought_together(clean: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that share a basket, the baskets that hold both and each, and the lift.

    The lift is how many times more often the two are bought together than if baskets were filled by chance.
    Names are compared as exact text; no pair is left out for being rare.
    """
    items = write_parquet(basket_products(clean), run_folder(clean.sparkSession, "basket_products"))
    baskets = items.select(F.count_distinct("basket")).scalar()
    together = _pairs(items, part_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    alone = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    counted = together.join(alone.toDF("product_a", "baskets_a"), "product_a").join(alone.toDF("product_b", "baskets_b"), "product_b")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return counted.select(
        "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both").cast("double") * baskets / by_chance).alias("lift"),
    )
