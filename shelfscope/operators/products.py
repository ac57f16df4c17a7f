"""Per-product and per-class sales aggregates.

The scoped lines arrive partitioned by receipt_id, so reducing them to one
row per (product, receipt) is shuffle-free. Every later aggregation groups
that reduced set and combines map-side first: a best-selling product that
sits on a tenth of all lines is spread over many tasks by the (product_id,
user_id) and (product_id, new_shop_id) keys and reaches its final task as
one partial row per upstream task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import DAYPARTS, Scope
from shelfscope.functions.expressions import (
    age_band_name, cents, daypart_flag, daypart_name, is_weekend, round_ratio,
)
from shelfscope.operators.members import unique_members
from shelfscope.operators.sales import receipt_products, scoped_lines
from shelfscope.sources.tables import Tables

PROFILE_COLUMNS = (
    "product_id", "friendly_name", "f_sugar", "small_vol_tag", "shops_num", "per_male",
    "per_female", *(f"per_{name}" for name, _ in DAYPARTS), "per_weekday", "per_weekendday",
    "min_max_price",
)


def product_sales_stats(pr: DataFrame, members: DataFrame) -> DataFrame:
    """Shop reach, buyer gender mix, daypart and weekpart shares and price
    spread per product of the receipt-product rows `pr`.

    members: one row per user_id with gender; buyers without a row count in
    the denominator of the gender shares.
    """
    receipt_stats = (pr.groupBy("product_id")
                     .agg(F.count(F.lit(1)).alias("receipts"),
                          *[F.sum(daypart_flag("receipt_timestamp", name)).alias(f"n_{name}")
                            for name, _ in DAYPARTS],
                          F.sum(F.when(is_weekend("receipt_timestamp"), 1).otherwise(0))
                          .alias("n_weekend"),
                          F.min("min_price").alias("min_price"),
                          F.max("max_price").alias("max_price")))
    buyers = (pr.select("product_id", "user_id").distinct()
              .join(members.select("user_id", "gender"), "user_id", "left")
              .groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("buyers"),
                   F.sum(F.when(F.col("gender") == 1, 1).otherwise(0)).alias("n_male"),
                   F.sum(F.when(F.col("gender") == 2, 1).otherwise(0)).alias("n_female")))
    shops = (pr.where(F.col("new_shop_id").isNotNull())
             .select("product_id", "new_shop_id").distinct()
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("shops_num")))
    receipts = F.col("receipts")
    return (receipt_stats
            .join(buyers, "product_id", "inner")
            .join(shops, "product_id", "left")
            .select("product_id",
                    F.coalesce("shops_num", F.lit(0).cast("long")).alias("shops_num"),
                    round_ratio(F.col("n_male"), F.col("buyers")).alias("per_male"),
                    round_ratio(F.col("n_female"), F.col("buyers")).alias("per_female"),
                    *[round_ratio(F.col(f"n_{name}"), receipts).alias(f"per_{name}")
                      for name, _ in DAYPARTS],
                    round_ratio(receipts - F.col("n_weekend"), receipts).alias("per_weekday"),
                    round_ratio(F.col("n_weekend"), receipts).alias("per_weekendday"),
                    round_ratio(cents(F.col("min_price")), cents(F.col("max_price")))
                    .alias("min_max_price")))


def unique_product_tags(product_tags: DataFrame) -> DataFrame:
    """One row per product_id; rows sharing a product_id are exact copies."""
    return product_tags.dropDuplicates(["product_id"])


def scoped_receipt_products(tables: Tables, scope: Scope, category: int | None) -> DataFrame:
    return receipt_products(scoped_lines(tables, scope, category=category))


def class_product_profile(tables: Tables, scope: Scope, category: int | None,
                          rp: DataFrame | None = None) -> DataFrame:
    """Profile columns plus medium_pid for every sold catalogue product of
    `category`, or of every class when `category` is None. `rp` may pass in
    the matching receipt-product rows when the caller has them materialised."""
    if rp is None:
        rp = scoped_receipt_products(tables, scope, category)
    stats = product_sales_stats(rp, unique_members(tables.user_tags))
    products = tables.dim("products").select("product_id", "friendly_name")
    classes = tables.dim("product_class").select("product_id", "medium_pid")
    if category is not None:
        classes = classes.where(F.col("medium_pid") == category)
    sugar = tables.dim("drink_tags").select("product_id", "f_sugar")
    volume = tables.dim("product_tags", unique_product_tags).select("product_id", "small_vol_tag")
    return (stats.join(products, "product_id", "inner")
            .join(classes, "product_id", "inner")
            .join(sugar, "product_id", "left")
            .join(volume, "product_id", "left")
            .select("medium_pid", *PROFILE_COLUMNS))


def product_profile(tables: Tables, scope: Scope, rp: DataFrame | None = None) -> DataFrame:
    """Sales profile of every sold product of the target category that is in
    the catalogue: tags, shop reach, buyer gender mix, daypart and weekpart
    shares and price spread."""
    return class_product_profile(tables, scope, scope.category, rp).select(*PROFILE_COLUMNS)


def product_profile_all_categories(tables: Tables, scope: Scope,
                                   rp: DataFrame | None = None) -> DataFrame:
    """The product profile rules applied to every class at once."""
    if rp is None:
        rp = scoped_receipt_products(tables, scope, None)
    stats = product_sales_stats(rp, unique_members(tables.user_tags))
    classes = tables.dim("product_class").select("product_id", "medium_pid")
    products = tables.dim("products").select("product_id")
    return (stats.join(products, "product_id", "left_semi")
            .join(classes, "product_id", "inner")
            .select("medium_pid", "product_id", "shops_num", "per_male", "per_female",
                    "per_weekendday", "min_max_price"))


def paid_to_list_ratio(lines: DataFrame) -> DataFrame:
    """Total unit price paid over total list price per product, over lines
    with a paid price; NULL when the list total is 0 or no line has a price."""
    sums = (lines.groupBy("product_id")
            .agg(F.sum(F.when(F.col("discount_price").isNotNull(), F.col("discount_price")))
                 .alias("paid"),
                 F.sum(F.when(F.col("discount_price").isNotNull(), F.col("item_sell_price")))
                 .alias("listed")))
    return sums.select("product_id",
                       round_ratio(cents(F.col("paid")), cents(F.col("listed")))
                       .alias("paid_to_list"))


AGE_SHARE_COLUMNS = tuple(f"age_{lo}_{lo + 9}" for lo in range(10, 80, 10)) + ("age_others",)


def product_buyer_age_shares(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each product's distinct buyers in each age band; buyers
    without a profile or age fall in age_others."""
    buyers = (lines.select("product_id", "user_id").distinct()
              .join(members.select("user_id", "age"), "user_id", "left")
              .withColumn("band", F.concat(F.lit("age_"), age_band_name("age"))))
    counts = (buyers.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("buyers"),
                   *[F.sum(F.when(F.col("band") == c, 1).otherwise(0)).alias(c)
                     for c in AGE_SHARE_COLUMNS]))
    return counts.select("product_id", *[round_ratio(F.col(c), F.col("buyers")).alias(c)
                                         for c in AGE_SHARE_COLUMNS])


def category_weekpart_shares(lines: DataFrame) -> DataFrame:
    """Per class, distinct receipts and the weekday and weekend shares of them."""
    per_receipt = lines.select("medium_pid", "receipt_id", "receipt_timestamp").distinct()
    counts = (per_receipt.groupBy("medium_pid")
              .agg(F.count(F.lit(1)).alias("receipts"),
                   F.sum(F.when(is_weekend("receipt_timestamp"), 1).otherwise(0))
                   .alias("n_weekend")))
    r = F.col("receipts")
    return counts.select("medium_pid", "receipts",
                         round_ratio(r - F.col("n_weekend"), r).alias("per_weekday"),
                         round_ratio(F.col("n_weekend"), r).alias("per_weekendday"))


def shop_daypart_traffic(lines: DataFrame) -> DataFrame:
    """Distinct member receipts and buyers per shop and part of the day."""
    per_receipt = (lines.select("shop_id", "receipt_id", "user_id", "receipt_timestamp")
                   .distinct()
                   .withColumn("daypart", daypart_name("receipt_timestamp")))
    return (per_receipt.groupBy("shop_id", "daypart")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_distinct("user_id").alias("buyers")))


def top_products_by_receipts(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most distinct receipts in each category, ties by
    product_id. The ranking window is partitioned by category and holds one
    row per sold product of it, so its size is bounded by the catalogue."""
    per_product = (lines.where(F.col("category").isNotNull())
                   .select("category", "product_id", "receipt_id").distinct()
                   .groupBy("category", "product_id")
                   .agg(F.count(F.lit(1)).alias("receipts")))
    w = Window.partitionBy("category").orderBy(F.desc("receipts"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "receipts"))
