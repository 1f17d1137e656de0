"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders with more products are paired in blocks of about this many.
BASKET_BLOCK = 200


def baskets(fact_sales: DataFrame) -> DataFrame:
    """Each product of each order once."""
    return fact_sales.select("order_id", "product_id").distinct()


def product_pairs(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """``(product_a, product_b, orders_together)`` for all pairs that share an order.

    An order with very many products is cut into blocks by product, and each
    pair of blocks is its own row, so that no row holds a huge order whole.
    """
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    large = sizes.filter("blocks > 1")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    placed = (items.join(large, "order_id", "left").withColumn("own", F.coalesce(own, F.lit(0)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))))
    groups = (placed.groupBy("order_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.sort_array(F.collect_list(F.struct("product_id", "own"))).alias("items")))
    first = groups.filter(F.size("items") > 1).select("a", "b", "items", F.explode("items").alias("x"))
    # pairs within one block belong to the row of that block alone
    partner = F.filter("items", lambda y: (y.product_id > F.col("x.product_id")) & ((F.col("a") == F.col("b")) | (y.own != F.col("x.own"))))
    pairs = first.select(F.col("x.product_id").alias("product_a"), F.explode(partner).alias("y"))
    return (pairs.groupBy("product_a", F.col("y.product_id").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders_together")))


def bought_together(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair with its support and its lift over what chance would give."""
    each = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.countDistinct("order_id").alias("all_orders"))
    together, all_orders = F.col("orders_together").cast("double"), F.col("all_orders")
    return (product_pairs(items, block)
            .join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together / all_orders).alias("support"),
                    (together * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
