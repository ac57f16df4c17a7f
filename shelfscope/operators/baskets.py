"""What is sold together on one receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def receipt_baskets(lines: DataFrame) -> DataFrame:
    """(receipt_id, products): the distinct products of each receipt, ascending."""
    return lines.groupBy("receipt_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """How often two products share a receipt, and how far that exceeds chance.

    One row per pair that shares a receipt, product_a < product_b. Pairs are
    formed within a receipt and counted before the shuffle, so popular products
    cost no more than the receipts that hold them.
    """
    later = F.expr("transform(products, (a, i) -> transform(slice(products, i + 2, size(products)), b -> struct(a, b)))")
    both = (baskets.select(F.explode(F.flatten(later)).alias("pair"))
            .groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("receipts_both")))
    single = (baskets.select(F.explode("products").alias("product"))
              .groupBy("product").agg(F.count(F.lit(1)).alias("receipts")))
    total = baskets.select(F.count(F.lit(1))).scalar()
    a, b, n = F.col("receipts_a"), F.col("receipts_b"), F.col("receipts_both")
    return (both.join(single.select(F.col("product").alias("product_a"), F.col("receipts").alias("receipts_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("receipts").alias("receipts_b")), "product_b")
            .select("product_a", "product_b", a, b, n, (n / a).alias("confidence_a_b"), (n / b).alias("confidence_b_a"),
                    (n.cast("double") * total / (a.cast("double") * b)).alias("lift")))
