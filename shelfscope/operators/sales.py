"""The in-scope sales lines that every member and product feature reads.

Plan shape: receipts are filtered on sale time and buyer (pushed into the
Parquet scan), joined to the shop table, reduced to one row per
receipt_id (one shuffle on receipt_id), then joined to the receipt lines on
receipt_id (the receipt side keeps its partitioning, so only the lines are
shuffled) and to the product classes. Aggregations that group by
receipt_id plus receipt attributes therefore run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import Scope
from shelfscope.functions.expressions import in_window
from shelfscope.sources.tables import Tables

LINE_COLUMNS = (
    "receipt_id", "user_id", "shop_id", "new_shop_id", "receipt_timestamp", "product_id",
    "medium_pid", "category", "quantity", "discount_price", "item_sell_price",
)


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id; rows sharing a receipt_id are repeated uploads."""
    return receipts.dropDuplicates(["receipt_id"])


def member_receipts(tables: Tables, scope: Scope, any_region: bool = False) -> DataFrame:
    """In-window member receipts of one region with their shop, one row per receipt."""
    receipts = (tables.receipts
                .where((F.col("user_id") > 0)
                       & in_window("receipt_timestamp", scope.start, scope.end))
                .select("receipt_id", "user_id", "shop_id", "receipt_timestamp"))
    shops = tables.dim("shops").select("shop_id", "new_shop_id", "region_block_code")
    if not any_region:
        shops = shops.where(F.col("region_block_code") == F.lit(scope.region))
    else:
        shops = shops.where(F.col("region_block_code").isNotNull())
    joined = receipts.join(shops, "shop_id", "inner")
    return unique_receipts(joined)


def scoped_lines(tables: Tables, scope: Scope, category: int | None = None,
                 any_region: bool = False) -> DataFrame:
    """In-scope sales lines: region, member buyer, no promotion, sale time in window.

    One row per receipt line (exact repeated lines stay), joined to its
    receipt (repeated uploads once), shop and product class; lines missing
    any of these drop. With `category` only that medium_pid is kept; with
    `any_region` every non-NULL region is kept and `region_block_code` is
    returned as an extra column.
    """
    receipts = member_receipts(tables, scope, any_region=any_region)
    items = (tables.receipt_item
             .where(F.col("promotion_type") == scope.promotion_type)
             .select("receipt_id", "product_id", "quantity", "discount_price",
                     "item_sell_price"))
    classes = tables.dim("product_class").select("product_id", "medium_pid", "category")
    if category is not None:
        classes = classes.where(F.col("medium_pid") == category)
    lines = receipts.join(items, "receipt_id", "inner").join(classes, "product_id", "inner")
    cols = list(LINE_COLUMNS) + (["region_block_code"] if any_region else [])
    return lines.select(*cols)


def unclassified_scoped_lines(tables: Tables, scope: Scope) -> DataFrame:
    """Like scoped_lines for every non-NULL region, without requiring a product class."""
    receipts = member_receipts(tables, scope, any_region=True)
    items = (tables.receipt_item
             .where(F.col("promotion_type") == scope.promotion_type)
             .select("receipt_id", "product_id", "quantity", "discount_price"))
    return receipts.join(items, "receipt_id", "inner")


def receipt_products(lines: DataFrame) -> DataFrame:
    """One row per (receipt, product) with the receipt's attributes, the
    product's class and the lines' spend and unit-price range.

    Grouping keys start with receipt_id, so on lines partitioned by
    receipt_id this needs no shuffle. Member and product aggregates all
    derive from this one subplan, which lets Spark reuse its exchanges
    instead of joining the fact tables once per aggregate.
    """
    return (lines
            .groupBy("receipt_id", "user_id", "shop_id", "new_shop_id", "receipt_timestamp",
                     "product_id", "medium_pid", "category")
            .agg(F.sum(F.col("discount_price") * F.col("quantity")).alias("amount"),
                 F.min("discount_price").alias("min_price"),
                 F.max("discount_price").alias("max_price"),
                 F.sum("discount_price").alias("paid"),
                 F.sum(F.when(F.col("discount_price").isNotNull(), F.col("item_sell_price")))
                 .alias("listed")))
