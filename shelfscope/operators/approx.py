"""Sketch-based estimates that need one pass and bounded memory per group.

Distinct counts use mergeable HyperLogLog sketches, which Spark builds
map-side and merges after the shuffle, so no (key, value) pair set is ever
shuffled. Quantiles use percentile_approx, whose rank error is
1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import Scope
from shelfscope.functions.expressions import in_window, line_amount
from shelfscope.operators.baskets import receipt_baskets
from shelfscope.sources.tables import Tables

# log2 of the HLL register count: about 0.8% relative standard error.
HLL_LG_K = 14

# Products with up to this many buyers are counted exactly; sketches that say
# a little more may belong to such a product, so they are counted as well.
EXACT_BUYERS, EXACT_MARGIN = 100, 1.2


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_product_buyers(lines: DataFrame) -> DataFrame:
    """Estimated distinct member buyers per product; exact for up to EXACT_BUYERS."""
    estimates = lines.groupBy("product_id").agg(approx_distinct("user_id").alias("estimate"))
    small = estimates.where(F.col("estimate") <= EXACT_BUYERS * EXACT_MARGIN).select("product_id")
    exact = (lines.select("product_id", "user_id").join(small, "product_id", "left_semi").distinct()
             .groupBy("product_id").agg(F.count("user_id").cast("double").alias("exact")))
    return (estimates.join(exact, "product_id", "left")
            .select("product_id", F.coalesce("exact", "estimate").alias("buyers_estimate")))


def approx_shop_reach(receipts: DataFrame, scope: Scope) -> DataFrame:
    """Estimated distinct members per shop over in-window member receipts;
    shops missing from the shop table are kept."""
    return (receipts.where((F.col("user_id") > 0)
                           & in_window("receipt_timestamp", scope.start, scope.end))
            .groupBy("shop_id").agg(approx_distinct("user_id").alias("members_estimate")))


def receipt_values(tables: Tables, scope: Scope) -> DataFrame:
    """Value of each in-window member receipt with at least one priced,
    non-promoted line, with its cleaned region code."""
    receipts = (tables.receipts
                .where((F.col("user_id") > 0)
                       & in_window("receipt_timestamp", scope.start, scope.end))
                .select("receipt_id", "shop_id").dropDuplicates(["receipt_id"]))
    shops = tables.dim("shops", lambda d: d.where(F.col("region_block_code").isNotNull())
                       .select("shop_id", F.lower(F.trim("region_block_code")).alias("region")))
    items = (tables.receipt_item
             .where((F.col("promotion_type") == scope.promotion_type)
                    & F.col("discount_price").isNotNull() & F.col("quantity").isNotNull())
             .select("receipt_id", line_amount().alias("amount")))
    return (receipts.join(shops, "shop_id", "inner").join(items, "receipt_id", "inner")
            .groupBy("receipt_id", "region").agg(F.sum("amount").alias("value")))


def approx_basket_quantiles(values: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Receipt count and approximate 25th, 50th, 75th and 90th percentile of
    receipt value per region."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return (values.groupBy("region")
            .agg(F.count(F.lit(1)).alias("receipts"), q.alias("q"))
            .select("region", "receipts", *[F.col("q")[i].alias(name) for i, name in
                                            enumerate(("p25", "p50", "p75", "p90"))]))


def product_receipts(lines: DataFrame) -> DataFrame:
    """(product_id, receipts): distinct receipts with each product; under a NULL product_id, all receipts.

    One pass: the lines arrive partitioned by receipt, each receipt becomes its
    set of products and an empty product that counts the receipts themselves,
    and tasks add up their counts before the only shuffle, which carries one
    number per product and task. The counts have no error.
    """
    return (receipt_baskets(lines)
            .select(F.explode(F.array_append("products", F.lit(None).cast("bigint"))).alias("product_id"))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts")))


def frequent_products(counts: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least `support` of all receipts, from the written result of `product_receipts`, which is read twice."""
    total = counts.where("product_id IS NULL").select("receipts").scalar()
    return (counts.where(F.col("product_id").isNotNull() & (F.col("receipts") >= total * support))
            .select("product_id", F.col("receipts").cast("double").alias("receipts_estimate")))
